import random
from itertools import accumulate, pairwise
from os.path import commonprefix

from millrace.llm.line_dedup import remove_repeated_runs
from millrace.llm.suffix_array import build_suffix_array
from millrace.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, get_executed_plan


def brute_force_deduplicate(texts: list[str], min_chars: int) -> list[str]:
    """Remove duplicate runs by matching each minimal run to its first occurrence and extending line by line."""
    first_seen, results = {}, []
    for text in texts:
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            cumulative_sizes = accumulate(len(line) + 1 for line in lines[start:])
            min_lines = next(
                (n for n, size in enumerate(cumulative_sizes, 1) if size >= min_chars),
                0,
            )
            run = tuple(lines[start : start + min_lines])
            if run in first_seen:
                removed.update(
                    range(
                        start,
                        start + len(commonprefix([first_seen[run], lines[start:]])),
                    )
                )
            elif run:
                first_seen[run] = lines[start:]
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(rng.randint(1, 3)), k=rng.randint(1, 16)) for _ in range(60)
    ]
    sequences += [
        [0] * 16,
        [0] * 11 + [1],
        [0, 1] * 8,
        [0, 1] * 6 + [2],
        *sequences[:5],
    ]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    lengths = [len(sequence) for sequence in sequences for _ in sequence]
    rows = [
        (pos, suffix[0], length, len(suffix))
        for pos, (suffix, length) in enumerate(zip(suffixes, lengths))
    ]
    symbols = create_small_dataframe(
        spark, rows, "at long, symbol long, length long, remaining long"
    )

    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    expected = [(order[0], 0, None, 0)] + [
        (pos, rank, prev_pos, len(commonprefix([suffixes[pos], suffixes[prev_pos]])))
        for rank, (prev_pos, pos) in enumerate(pairwise(order), 1)
    ]
    assert_rows_equal(build_suffix_array(symbols), expected)


def test_matches_brute_force_with_skewed_lines(spark):
    rng = random.Random(2)
    lines = ["", "}", "end", "one two", "a line that is long enough"]
    texts = [
        "\n".join(rng.choices(lines, [1, 5, 2, 2, 1], k=rng.randint(1, 15)))
        for _ in range(120)
    ]
    texts += [
        *texts[:10],
        "\n".join(["end"] * 16),
        texts[3] + "\nits own line\n" + texts[4],
    ]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    result = remove_repeated_runs(documents(spark, rows), min_chars=12)
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate(brute_force_deduplicate(texts, 12))
    )


def test_repeated_runs_edge_case_rows_and_column_name_collisions(spark):
    boilerplate = "This notice is long enough to count."
    rows = [
        (1, f"first\n{boilerplate}\nok\nbye"),
        (2, f"ok\nsecond\n{boilerplate}\nok\nbye\nthe end"),
        (3, boilerplate),
        (3, boilerplate),
        (None, f"{boilerplate}\nno id"),
    ]
    docs = documents(
        spark,
        rows + EDGE_CASE_DOCS,
        "doc",
        "lines",
        "KEPT",
        "found",
        "removed_runs",
        "a.b",
    )
    result = remove_repeated_runs(docs)
    assert result.columns == [*docs.columns, "n_lines_removed"]
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines_removed", "lines"),
        [
            (*rows[0], 0, "extra"),
            (2, "ok\nsecond\nthe end", 3, "extra"),
            *[(3, "", 1, "extra")] * 2,
            (None, "no id", 1, "extra"),
            *((*row, 0, "extra") for row in EDGE_CASE_DOCS),
        ],
    )
    assert result.filter("doc_id = 2").first().removed_runs == [(2, 5, 1, 1)]
    assert "Python" not in get_executed_plan(result)


def test_empty_table(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
