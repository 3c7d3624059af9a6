WITH RECURSIVE parent_links AS (
    SELECT full_sha, unnest(parents) AS parent FROM commits
), contained AS (
    SELECT tag, tag_time, full_sha FROM release_tags
    UNION
    SELECT tag, tag_time, parent FROM contained JOIN parent_links USING (full_sha)
)
SELECT * FROM contained
