SELECT id, path, version, full_sha
FROM resolved_pending JOIN series_files USING (full_sha)
WHERE ends_with(via, 'Stable-' || version)
