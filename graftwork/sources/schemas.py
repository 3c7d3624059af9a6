"""Explicit schemas for all stored tables. Schema inference is never used."""

from __future__ import annotations

_TIMESTAMP_FIELDS = "created timestamp_ntz, updated timestamp_ntz"
_SKIPPED_SCHEMA = (
    "doc_seq bigint, line_no bigint, ledger string, sha string, branch string, kept_id bigint, "
    "cause string, differs boolean"
)

# Input tables from external sources.
INPUT_SCHEMAS = {
    "landed_docs": "doc_seq bigint, kind string, name string, issued timestamp_ntz, text string",
    "review_answers": "seq bigint, fix_id bigint, answer string, answered timestamp_ntz",
    "cve_resolutions": "seq bigint, item_id bigint, fixed_by string, recorded timestamp_ntz",
    "retired_names": "kind string, name string",
    "tree_lines": "repo string, branch string, path string, line_no bigint, line string",
    "commits": (
        "full_sha string, parents array<string>, author string, commit_time timestamp_ntz, "
        "subject string, body string, diff string, files array<string>"
    ),
    "release_tags": "tag string, full_sha string, tag_time timestamp_ntz",
    "conf_file_map": "branch string, dir string, file string, config string",
    "conf_branch_map": "branch string, config string, arch string, flavor string, value string",
}

# The fix and CVE ledgers, the CVE ledger's branch versions, and the name-to-ID lookup table.
LEDGER_SCHEMAS = {
    "fixes": (
        f"id bigint, sha string, branch string, subsys string, via string, done boolean, {_TIMESTAMP_FIELDS}"
    ),
    "cve_fixes": (
        "id bigint, sha string, branch string, ref string, potential boolean, fixed_by string, "
        f"{_TIMESTAMP_FIELDS}"
    ),
    "cve_branches": "branch string, kver int",
    "known_keys": "key_id bigint, kind string, name string",
}

# Audit and monitoring tables written by the jobs.
JOURNAL_SCHEMAS = {
    "ledger_events": (
        "ledger string, event string, id bigint, sha string, branch string, doc_seq bigint, "
        "line_no bigint, detail string"
    ),
    "receipts": (
        "arrival_no bigint, kind string, added bigint, first_id bigint, skipped bigint, "
        "rejected bigint, ref string, path string, modified bigint, size bigint"
    ),
    "rejects": "doc_seq bigint, name string, kind string, line_no bigint, reason string",
    "invalid_commit_records": "doc_seq bigint, name string, record_no bigint, record string",
    "skipped_fixes": _SKIPPED_SCHEMA,
    "skipped_items": _SKIPPED_SCHEMA,
    "dropped_fixes": "id bigint, branch string, sha string, done boolean, path string",
    "dropped_names": "key_id bigint, kind string, name string",
    "prune_summary": "kind string, dropped bigint",
    "backlog_changes": (
        "subsys string, branch string, todo_before bigint, closed bigint, added bigint, "
        "pruned bigint, todo_after bigint"
    ),
    "applied_resolutions": "item_id bigint, seq bigint",
    "accepted_fixes": "id bigint",
    "todo_progress": "subsys string, branch string, closed bigint, todo bigint",
    "feed_health": (
        "kind string, issue_date date, n_files bigint, n_failed bigint, n_empty bigint, "
        "n_bytes bigint"
    ),
    "followup_alerts": "branch string, full_sha string, target string",
}

# Commit history indexes, valid only while their source tables are unchanged.
INDEX_SCHEMAS = {
    "commit_releases": "full_sha string, release string",
    "commit_hunks": (
        "full_sha string, hunk_no int, path string, old_start int, old_count int, new_start int, "
        "new_count int, added bigint, removed bigint"
    ),
}

# Star schemas for exchanging the ledgers with other systems, with surrogate keys for names.
FIX_STAR_SCHEMAS = {
    "fix_facts": (
        "id bigint, sha_id bigint, done int, subsys_id bigint, branch_id bigint, via_id bigint, "
        f"{_TIMESTAMP_FIELDS}"
    ),
    "fix_sha_names": "id bigint, name string",
    "fix_subsys_names": "id bigint, name string",
    "fix_branch_names": "id bigint, name string",
    "fix_via_names": "id bigint, name string",
}
CVE_STAR_SCHEMAS = {
    "cve_facts": (
        "id bigint, sha_id bigint, ref_id bigint, potential int, fixed_by_id bigint, "
        f"branch_id bigint, {_TIMESTAMP_FIELDS}"
    ),
    "cve_sha_names": "id bigint, name string, upstream int",
    "cve_ref_names": "id bigint, name string",
    "cve_branch_names": "id bigint, name string, kver int",
}

# Star schema for the build configuration.
CONFIG_STAR_SCHEMAS = {
    "conf_file_facts": "branch_id bigint, file_id bigint, config_id bigint",
    "conf_value_facts": (
        "branch_id bigint, config_id bigint, arch_id bigint, flavor_id bigint, value string"
    ),
    "conf_branch_names": "id bigint, name string",
    "conf_dir_names": "id bigint, name string",
    "conf_file_names": "id bigint, name string, dir_id bigint",
    "conf_config_names": "id bigint, name string",
    "conf_arch_names": "id bigint, name string",
    "conf_flavor_names": "id bigint, name string",
}

SCHEMAS = {
    **INPUT_SCHEMAS,
    **LEDGER_SCHEMAS,
    **JOURNAL_SCHEMAS,
    **INDEX_SCHEMAS,
    **FIX_STAR_SCHEMAS,
    **CVE_STAR_SCHEMAS,
    **CONFIG_STAR_SCHEMAS,
}


def get_column_names(table: str) -> list[str]:
    """Return the column names of a stored table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]
