"""Generate small test tables that cover edge cases.

All data is synthetic, and much of the text is deliberately malformed. Hashes and names are sampled
from small pools so that duplicates, cycles and near matches are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import digest, make_tree_file_rows

BRANCHES = ["REL-1", "rel-1", "lab/ö", "a b", "😀", "\uffee", "no-tree"]
SUBSYSTEMS = ["net", "Net", "", "x (y) for z", "'q\"", "😀", "\uffee"]
VIAS = [
    None,
    "",
    "Stable-6.1",
    "Stable-6.1",
    "x Stable-6",
    "Stable-6.1\n",
    "Stable-6.",
    "Stable-",
]
REFS = ["CVE-1", "", "CVE-2 with CVSS 1", "é\r"]
FILES = [
    "Makefile",
    "a/b.c",
    "a/c.c",
    "a/b/c.c",
    "/root.c",
    "a/",
    "",
    "ü/\n.c",
    "./Makefile",
]
LINE_BREAKS = ["\n"] * 8 + [
    "\r\n",
    "\r",
    "\v",
    "\f",
    "\x1c",
    "\x1d",
    "\x1e",
    "\x85",
    "\u2028",
    "\u2029",
]
SPACES = [" "] * 8 + ["  ", "\t", "\xa0", "\u3000", "\x1f", "\u200b", ""]
DIFF_LINES = [
    "+a",
    "+b",
    "-b",
    "+c",
    "+",
    "-",
    "+ a",
    "+a\r",
    "++x",
    "+++ f",
    "--- f",
    " context",
]
PATCH_FOLDERS = ["patches.distro/", "patches.distro/", "patches.x/a:b ", "patches_old/"]
STABLE_FOLDERS = [
    "queue-6.1",
    "queue-6.1",
    "queue-6",
    "releases/6.1.9",
    "releases/6.10.1",
]
STABLE_FOLDERS += [
    "releases/6..2",
    "releases/6.1.x",
    "releases/6.1",
    "queue-6.1x",
    "old/queue-6.1",
]
VERSIONS = ["6.4", "5.14.21\r", "1=05.003", '"6.1"', "99999999999.1", "21474836.47"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    hashes = [digest((seed, i)) for i in range(36)]
    hashes += [hashes[0][:12] + "0" * 28, hashes[1][:7] + "1" * 33]
    missing_hashes = [digest("absent"), digest("gone")]

    def make_list(factory, max_size):
        return [factory() for _ in range(rng.randint(0, max_size))]

    def make_timestamp():
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            days=pick([0, 0, -400, 31, 298, 482, 700]),
            microseconds=pick([0, 0, 999_999, 1_500_000]),
        )

    def make_sha(*lengths):
        return (pick(hashes + missing_hashes) + "abc")[
            : pick(lengths or (12, 12, 12, 40, 40, 7, 13, 43))
        ]

    def make_noisy_sha():
        return pick(
            [make_sha()] * 8
            + [make_sha().upper(), f"0{make_sha()}0", make_sha(1, 2, 5)]
        )

    def make_subject():
        return f"Subject: [x] Pending Fixes{pick(['', ' Update', ' x'])} (1) for {pick(SUBSYSTEMS)}"

    def make_report_line():
        suffix = pick(
            [
                "",
                "",
                " via Stable-6.1",
                f" as fix for {make_sha()}",
                " via ",
                " via  x ",
                " ",
            ]
        )
        proposal = f"{pick(SPACES)}Considered for {pick(BRANCHES)}{suffix}"
        return pick(
            [proposal] * 8
            + [f"{make_noisy_sha()} title", ""] * 3
            + [" ", "=" * 10, make_subject()]
        )

    def make_report_text():
        separator = pick(["=" * 10] * 4 + ["=" * 12 + "x", "=" * 9])
        lines = [
            *make_list(make_subject, 5),
            separator,
            *make_list(make_report_line, 90),
        ]
        return "".join(line + pick(LINE_BREAKS) for line in lines)[: pick([None, -1])]

    def make_log_line():
        verb = pick(["backport", "might need backport of", "backport of", "skip"])
        action = f"{pick(BRANCHES)}: MANUAL: {verb} {make_noisy_sha()}{pick([' (x)', ' ', ' \r', ''])}"
        suffix = pick([" 7.8", " 5.", " n/a", "", f": MANUAL: backport {make_sha()} "])
        return pick(
            [action] * 5 + [f"Security fix for {pick(REFS)} with CVSS{suffix}", ""]
        )

    def make_commit_body():
        tags = [
            "Fixes:",
            "Fixes:",
            "prefixes:",
            "FIXES:",
            "cC: <stable@example.org> # x #",
        ]
        return "".join(
            make_list(
                lambda: pick(tags)
                + pick(SPACES)
                + make_noisy_sha()
                + pick(LINE_BREAKS),
                3,
            )
        )

    def make_commit_record():
        commit_sha = pick([digest(rng.randrange(12))] * 4 + [make_sha()])
        epoch_seconds = pick(
            ["1710037800"] * 6 + ["0", "9999999999", "12345678901", "٣"]
        )
        parents = f" {make_sha()}  {make_sha()}"
        fields = [
            commit_sha,
            parents,
            "me",
            epoch_seconds,
            "s",
            make_commit_body() + "\n",
            "\na\n\nb",
            "d",
            "",
        ]
        return pick(["", "\n", "\n\n"]) + "\x1f".join(
            fields[: pick([7, 7, 8, 8, 6, 9, 0])]
        )

    def make_document(doc_seq):
        kind = pick(["report", "report", "cve_log", "cve_log", "commit_log", "other"])
        text_by_kind = {
            "cve_log": "\n".join(make_list(make_log_line, 9)),
            "commit_log": "\x1e".join(make_list(make_commit_record, 9)),
        }
        text = pick(
            [text_by_kind.get(kind, make_report_text())] * 12 + [None, "", "\n"]
        )
        return doc_seq, kind, "name", make_timestamp(), text

    def make_patch_line():
        tag = (
            pick(["", "", "", " "])
            + "Git-commit:"
            + pick([*SPACES, "\v", " "])
            + make_noisy_sha()
        )
        return pick(
            [tag, tag, f"double free {make_noisy_sha()}", *rng.sample(DIFF_LINES, 3)]
        )

    def make_stable_lines():
        deps = make_list(
            lambda: f"Stable-dep-of:{pick(SPACES)}{make_noisy_sha()} (x)", 2
        )
        return [
            f"commit {pick(['', '', 'ff'])}{make_sha(40, 40, 43, 12)} upstream.",
            *deps,
        ]

    tree = []
    for branch, version in zip(BRANCHES, VERSIONS):
        tree += make_tree_file_rows(
            branch, "rpm/config.sh", "# x", f"SRCVERSION={version}", "SRCVERSION=1.1"
        )
        entries = make_list(
            lambda: f"{pick(['', '', '# '])}{make_noisy_sha()} # not built", 8
        )
        tree += make_tree_file_rows(branch, "blacklist.conf", *entries)
        patches = [f"{pick(PATCH_FOLDERS)}{i}" for i in range(20)]
        for path in patches:
            tree += make_tree_file_rows(branch, path, *make_list(make_patch_line, 7))
        series = [
            pick(["\t{}", "{} # x\r", "# {}", " "]).format(pick(patches))
            for _ in range(30)
        ]
        tree += make_tree_file_rows(branch, "series.conf", *series)
    for i in range(120):
        tree += make_tree_file_rows(
            "", f"{pick(STABLE_FOLDERS)}/{i}.patch", *make_stable_lines()
        )

    def make_unique_keys(sha_lengths, max_count):
        pairs = sorted(
            {(make_sha(*sha_lengths), pick(BRANCHES)) for _ in range(max_count)}
        )
        row_ids = rng.sample(range(-50, 250), len(pairs))
        return [(row_id, *pair) for row_id, pair in zip(row_ids, pairs)]

    fixes = [
        (
            *key,
            pick(SUBSYSTEMS),
            pick(VIAS),
            rng.random() < 0.25,
            make_timestamp(),
            make_timestamp(),
        )
        for key in make_unique_keys([12], 220)
    ]
    fixed_by_values = ["", "wontfix", make_sha(40), make_sha(12), "😀" * 13]
    cve_fixes = [
        (
            *key,
            pick(REFS),
            rng.random() < 0.5,
            pick([None] * 5 + fixed_by_values),
            make_timestamp(),
            make_timestamp(),
        )
        for key in make_unique_keys([40, 40, 12, 7, 1, 43], 120)
    ]
    known_keys = {
        pair
        for row in fixes
        for pair in zip(("sha", "branch", "subsys", "via"), row[1:])
    }
    known_keys |= {
        pair
        for row in cve_fixes
        for pair in zip(("upstream_sha", "cve_branch", "ref"), row[1:])
    }
    known_keys |= {
        (kind, name)
        for name in fixed_by_values
        for kind in ("local_sha", "via", "subsys")
    }
    known_keys = sorted(pair for pair in known_keys if pair[1] is not None)
    known_keys = rng.sample(known_keys, len(known_keys) * 9 // 10)

    def make_commit(index, full_sha):
        parents = make_list(
            lambda: pick(hashes[max(index - 4, 0) : index] + missing_hashes[:1]), 3
        )
        diff = pick([None] + ["\n".join(make_list(lambda: pick(DIFF_LINES), 6))] * 4)
        return (
            full_sha,
            parents,
            "me",
            make_timestamp(),
            "s",
            make_commit_body(),
            diff,
            make_list(lambda: pick(FILES), 2),
        )

    def pick_config():
        return pick(["CONFIG_A", "CONFIG_B", ""])

    replies = ["y", " Y\u3000", "y\n", "\x1fy", "yes", "\uff59", "", None]
    answers = [
        (seq, rng.randrange(-60, 60), pick(replies), make_timestamp())
        for seq in range(-9, 150)
    ]
    resolutions = [
        (seq, rng.randrange(200, 300), pick(fixed_by_values), make_timestamp())
        for seq in range(-9, 70)
    ]
    tags = [
        "v5.3",
        "v5.14-rc1",
        "v6.4",
        "v6.123",
        "v1234.1",
        "V2.0",
        "😀",
        "\uffee",
        "pull",
    ]
    dir_file_pairs = [
        (".", "Makefile"),
        ("a", "b.c"),
        ("a/b", "c.c"),
        ("", "root.c"),
        ("a", ""),
        (".", ""),
    ]
    return {
        "landed_docs": [
            make_document(doc_seq) for doc_seq in rng.sample(range(-40, 10**12), 120)
        ],
        "fixes": fixes,
        "cve_fixes": cve_fixes,
        "cve_branches": [("REL-1", 502), ("a b", 502), ("😀", 0), ("no-tree", 610)],
        "known_keys": [(3 * i - 20, *pair) for i, pair in enumerate(known_keys)],
        "review_answers": rng.choices(answers, k=200),
        "cve_resolutions": rng.choices(resolutions, k=100),
        "tree_lines": rng.sample(tree, len(tree)),
        "commits": [make_commit(i, full_sha) for i, full_sha in enumerate(hashes)],
        "release_tags": [(tag, make_sha(40), make_timestamp()) for tag in tags],
        "conf_file_map": [
            (
                pick(BRANCHES),
                *pick(dir_file_pairs),
                pick([pick_config(), pick_config(), None]),
            )
            for _ in range(60)
        ],
        "conf_branch_map": [
            (
                pick(BRANCHES),
                pick_config(),
                pick(["x86", "arm", None]),
                pick(["a", "a", None]),
                value,
            )
            for value in rng.choices(["y", "m", "n", "Y", None], k=50)
        ],
    }
