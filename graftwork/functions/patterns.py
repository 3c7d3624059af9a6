"""Patterns for parsing reports, security logs, patch trees and commit messages.

These Java regular expressions match single lines in the formats written by the source tools.
``(?s)`` lets ``.`` match a stray carriage return; ``(?U)`` makes ``\\s`` match Unicode whitespace.
"""

# Reports and commit messages are split on every Unicode line break and on the file, group and
# record separators. Logs are split only on line feeds.
UNICODE_LINE_BREAK = r"\R"
SEPARATOR_CONTROLS = "\x1c\x1d\x1e"
LINE_FEED = "\n"

# Pending-fix reports.
REPORT_SEPARATOR = "=========="
REPORT_SUBJECT = r"(?s)\ASubject: .* Pending Fixes(?: Update)? \([^)]+\) for (.*)\z"
REPORT_CANDIDATE = r"(?sU)\A\s+Considered for (\S+)(?: (?:via|as fix for) (.+))?\z"

# The first line of a report block, or a blacklist entry.
LEADING_HASH = r"\A([0-9a-f]{12})"

# Security-check logs.
LOG_HEADER = r"(?s)\ASecurity fix for (.*) with CVSS(?: ([0-9]+(?:\.[0-9]+)?))?"
LOG_ACTION = r"\A([^:]+): MANUAL: (might need )?backport(?: of)? ([0-9a-f]+) "

# Source trees.
COMMIT_TAG = r"\AGit-commit:\s+([0-9a-f]{12})"
SERIES_ENTRY = r"\A\s*([^#]*[^#\s])"
SOURCE_VERSION = r"(?s)\A.*=([0-9]+)\.([0-9]+)(?:\.([0-9]+))?"
HUNK_HEADER = (
    r"\A@@ -([0-9]{1,9})(?:,([0-9]{1,9}))? \+([0-9]{1,9})(?:,([0-9]{1,9}))? @@"
)

# Stable series.
STABLE_VIA = r"Stable-([0-9.]+)\z"
STABLE_QUEUE_PATH = r"\Aqueue-([0-9.]+)/"
STABLE_RELEASE_PATH = r"\Areleases/([0-9.]+)\."
SERIES_PATH = r"\A(?:queue-([0-9]+\.[0-9]+)|releases/([0-9]+\.[0-9]+)\.([0-9]{1,9}))/"
UPSTREAM_QUOTE = r"(?:\Acommit|[Uu]pstream (?:id|commit)) ([0-9a-f]{12,40})"
STABLE_DEPENDENCY = r"(?U)Stable-dep-of:\s*([0-9a-f]+)"

# Upstream history.
FIXES_TRAILER = r"(?sU)(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+([0-9A-Fa-f]{6,})"
RELEASE_TAG = r"\Av([0-9]{1,3})\.([0-9]{1,2})"
FULL_HASH = r"\A[0-9a-f]{40}\z"
EPOCH_SECONDS = r"\A[0-9]{1,10}\z"

# The review answer that marks a fix as done.
ACCEPTING_ANSWER = r"(?U)\A\s*[yY]\s*\z"
