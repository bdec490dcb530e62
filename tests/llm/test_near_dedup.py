import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from millrace.llm import jobs, near_dedup
from millrace.llm.components import connected_components
from millrace.llm.minhash import MinHash
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from millrace.session import create_small_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    replace_words,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, read_table_rows


def shingles(text: str | None, width: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, smaller), (right_id, larger) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            smaller
            and 100 * len(smaller) >= 80 * len(larger)
            and clusters[left_id] is not clusters[right_id]
        ):
            intersection_size = len(smaller & larger)
            if 100 * intersection_size >= 80 * (
                len(smaller) + len(larger) - intersection_size
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def make_near_duplicate_docs() -> list[tuple]:
    """Generate dense, borderline and chained clusters, exact duplicates, and pairs at and just below 80% similarity."""
    rng = random.Random(3)
    texts = [
        replace_words(generate_text(120, 1), rng.sample(range(120), 1), n)
        for n in range(60)
    ]
    texts += [
        replace_words(generate_text(80, 2), rng.sample(range(80), rng.randint(1, 5)), n)
        for n in range(80)
    ]
    texts += [
        replace_words(generate_text(100, 3), range(0, 6 * n, 2)) for n in range(15)
    ]
    texts += [generate_text(30, 4)] * 20 + [
        generate_text(30, 4).upper(),
        "one",
        "ONE",
        "one two",
        "É",
        "é",
    ]
    texts += [
        generate_text(41, 5),
        generate_text(51, 5),
        generate_text(40, 6),
        generate_text(51, 6),
    ]
    texts += [generate_text(40, seed) for seed in range(100, 140)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "limits"),
    [(2, {}), (2, {"long_list": 8, "block_bytes": 20_000}), (5, {})],
)
def test_components_match_brute_force(spark, width, limits):
    rows = make_near_duplicate_docs()
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), MinHash(width), **limits),
        brute_force_near_duplicates(rows, width),
    )


def make_templated_texts(count: int) -> list[str]:
    """Generate texts with 73% Jaccard similarity to each other and 85% to their shared template."""
    return [
        " ".join([generate_text(85, 7), *(f"own{n}x{i}" for i in range(15))])
        for n in range(count)
    ]


@pytest.mark.parametrize("blank_forms", [[], [generate_text(85, 7)]])
def test_clusters_templated_texts_without_all_pairs_comparison(
    spark, monkeypatch, blank_forms
):
    replication_factors = []
    original_link_tiles = near_dedup._link_tiles

    def spy_link_tiles(tile_assignments, *args):
        replication_factors.append(
            tile_assignments.selectExpr("sum(size(tiles)) / count(*)").first()[0]
        )
        return original_link_tiles(tile_assignments, *args)

    monkeypatch.setattr(near_dedup, "_link_tiles", spy_link_tiles)
    texts = make_templated_texts(400)
    rows = list(
        enumerate(
            [
                *texts,
                replace_words(texts[9], [40]),
                replace_words(texts[300], [95]),
                *blank_forms,
            ]
        )
    )
    result = find_near_duplicates(
        documents(spark, rows), MinHash(2), long_list=8, block_bytes=30_000
    )
    assert_rows_equal(result, brute_force_near_duplicates(rows, 2))
    assert len(replication_factors) == 2 and max(replication_factors) < 4


def test_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        jobs.near_dedup(spark, sample_dir), brute_force_near_duplicates(rows, 2)
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (950, LONG_TEXT + " more"),
        (None, "A text without an id of its own."),
    ]
    docs = documents(spark, rows, "kept", "component", "count", "text_hash", "a.b")
    shingle_counts = [(doc_id, len(shingles(text, 5))) for doc_id, text in rows]
    expected = [
        (doc_id, count, 904 if doc_id == 950 else doc_id, doc_id != 950)
        for doc_id, count in shingle_counts
    ]
    assert_rows_equal(find_near_duplicates(docs), expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [*set(EDGE_CASE_DOCS), rows[-1]]
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (300, 300),
    ]
    components = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert_rows_equal(
        components,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in range(101, 200)),
        ],
    )


def test_min_collisions_increases_with_similarity_threshold():
    assert (
        MinHash(percent=50).min_collisions
        < MinHash(percent=80).min_collisions
        < 0.8 * 128
    )
    assert MinHash(percent=100).min_collisions == 128
    with pytest.raises(ValueError, match="too few"):
        MinHash(percent=10, coordinates=16)
