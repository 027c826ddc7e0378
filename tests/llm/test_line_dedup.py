"""Tests for line deduplication and its suffix array against brute-force results."""

from __future__ import annotations

import os
import random
from collections import Counter

from gridtide.llm import queries
from gridtide.llm.line_dedup import (
    MIN_CHARS,
    MIN_COPIES,
    MIN_WORDS,
    remove_repeated_lines,
    find_repeated_runs,
)
from gridtide.llm.suffix_array import find_longest_earlier_matches, rank_suffixes
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    make_random_text,
    read_sample_rows,
    split_on_whitespace,
)


def brute_force_dedup(texts: dict[int, str], min_chars: int) -> list[tuple]:
    """Deduplicate lines by comparing each run of lines with every earlier run in the corpus."""
    line_counts = Counter(
        line.strip(" \t\r") for text in texts.values() for line in text.split("\n")
    )

    def should_remove(run: tuple[str, ...], is_whole_doc: bool) -> bool:
        return (
            sum(len(line) + 1 for line in run) >= min_chars
            or len(split_on_whitespace(" ".join(run))) >= MIN_WORDS
            or any(
                is_whole_doc or line_counts[line] >= MIN_COPIES
                for line in filter(split_on_whitespace, run)
            )
        )

    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(line.strip(" \t\r") for line in lines[start:stop])
                if run in seen and should_remove(run, len(run) == len(lines)):
                    removed_indices.update(range(start, stop))
                seen.add(run)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        result.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return result


def test_suffixes_are_sorted_and_matched_across_many_blocks(spark):
    rng = random.Random(5)
    sequences = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(12)]
    sequences += [[0] * size + [size] for size in range(3, 15)] + [
        sequences[0],
        [1] * 14,
    ]
    suffixes = {
        (d, p): seq[p:] for d, seq in enumerate(sequences) for p in range(len(seq))
    }
    rows = [(*start, suffix[0], len(suffix)) for start, suffix in suffixes.items()]
    symbols = make_dataframe(spark, "doc int, place int, symbol long, rest int", rows)
    ranked, levels = rank_suffixes(symbols, seed=4)

    ranks = {
        (doc, position): rank
        for doc, position, rank in collect_sorted_rows(ranked, "doc", "place", "rank")
    }
    assert sorted(suffixes, key=ranks.get) == sorted(suffixes, key=suffixes.get)

    def common_prefix_length(a, b):
        return len(os.path.commonprefix([suffixes[a], suffixes[b]]))

    max_lengths = {
        a: max((common_prefix_length(a, b) for b in suffixes if b < a), default=0)
        for a in suffixes
    }
    matches = find_longest_earlier_matches(ranked, levels, block_size=7).collect()
    actual = sorted((tuple(match.start), match.length) for match in matches)
    assert actual == sorted(
        (start, length) for start, length in max_lengths.items() if length
    )
    assert all(
        m.source < m.start and common_prefix_length(m.start, m.source) == m.length
        for m in matches
    )


def test_repeated_runs_are_maximal_and_reference_their_source(spark):
    rows = [
        (1, "x\naaaa\nbbbb\n}\ny"),
        (2, "z\nq\n aaaa\r\nbbbb\n}\nw\n}"),
        (3, "aaaa\nv"),
    ]
    assert collect_sorted_rows(
        find_repeated_runs(documents(spark, rows), min_chars=10)
    ) == [(2, 2, 3, 1, 1)]


def test_removes_short_boilerplate_and_preserves_clean_documents(spark):
    # The boilerplate is synthetic test data.
    footer = "Sign up for our letter and never miss a new story."
    header = "Share"
    bodies = [
        f"{make_random_text(n, 9)}\n{make_random_text(100 + n, 9)}" for n in range(40)
    ]
    pages = [(n, f"{header}\n{body}\n{footer}") for n, body in enumerate(bodies[:30])]
    clean = [(n, bodies[n].replace("\n", "\n\nOf course.\n")) for n in range(30, 33)]
    clean += clean[:1] * MIN_COPIES
    clean += [(n, bodies[n].replace("\n", "\n\n")) for n in range(33, 40)]
    originals = [
        (40, "Hi\nall"),
        (41, "a\nup to us"),
        (42, f"b\n{'字' * 40}"),
        (43, "c\nx y\n\nz"),
    ]
    duplicates = [
        (50, "Hi\nall"),
        (51, "d\nup to us"),
        (52, f"e\n{'字' * 40}"),
        (53, "f\nx y\n\nz"),
    ]
    result = remove_repeated_lines(
        documents(spark, pages + clean + originals + duplicates)
    )
    assert collect_sorted_rows(result) == sorted(
        [(*row, 0) for row in pages[:1] + clean + originals]
        + [(n, bodies[n], 2) for n in range(1, 30)]
        + [(50, "", 2), (51, "d", 1), (52, "e", 1), (53, "f", 3)]
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    line = make_random_text(1, 20)
    other_line = make_random_text(2, 20)
    long_line = make_random_text(3, 60_000)
    rows = [
        (None, other_line),
        (1, line),
        (1, line),
        (2, line),
        (3, None),
        (4, ""),
        (5, f"{long_line}\n{long_line}\n{long_line}\nend\n{other_line}"),
    ]
    docs = documents(
        spark, rows, "doc", "row", "cuts", "result", "a.b", "n_lines_removed"
    )
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines_removed", "cuts") == [
        (1, line, 0, "extra"),
        (1, line, 0, "extra"),
        (2, "", 1, "extra"),
        (3, None, 0, "extra"),
        (4, "", 0, "extra"),
        (5, f"{long_line}\nend", 3, "extra"),
        (None, other_line, 0, "extra"),
    ]


def test_query_matches_brute_force(spark, small_corpus):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_rows(small_corpus, "documents")
    }
    assert collect_sorted_rows(
        queries.line_dedup(spark, small_corpus)
    ) == brute_force_dedup(texts, MIN_CHARS)
