from __future__ import annotations

import json
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    components_by_node,
    random_text,
    with_conflicting_columns,
)
from tests.test_volume import event_log, count_shuffled_rows
from vouchlens.llm import line_dedup
from vouchlens.llm.corpus import keyed_texts
from vouchlens.llm.line_dedup import LineSimilarity, dedup_lines, line_signatures


def normal_form(line: str) -> tuple[str, ...]:
    return tuple(re.findall(r"\w+", line.lower()))


def edit_distance(source: tuple, target: tuple) -> int:
    target_words = np.array(target)
    offsets = np.arange(len(target) + 1)
    row = offsets
    for index, word in enumerate(source, 1):
        row = np.concatenate(
            [[index], np.minimum(row[1:] + 1, row[:-1] + (target_words != word))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def add_typos(rng: random.Random, line: str, num_typos: int) -> str:
    for _ in range(num_typos):
        index = rng.randrange(len(line))
        line = line[:index] + rng.choice(["q", "", "qq"]) + line[index + 1 :]
    return line


def collect_signatures(df) -> dict[tuple[int, int], int]:
    return {
        (row.place.doc.id, row.place.number): row.signature
        for row in line_signatures(keyed_texts(df)).collect()
    }


def test_signature_bits_match_weighted_majority_vote(spark):
    rng = random.Random(7)
    lines = [random_text(rng, size) for size in (1, 2, 7, 8, 9, 40, 128, 129, 70_000)]
    for (doc_id, _), signature in collect_signatures(
        create_documents_df(spark, enumerate(lines))
    ).items():
        words = lines[doc_id].split()
        weighted_hashes = [
            (xxhash.xxh64_intdigest(word, 42), min(len(word), 8)) for word in set(words)
        ]
        for bit in range(64):
            weighted_sum = sum(
                weight if word_hash >> bit & 1 else -weight
                for word_hash, weight in weighted_hashes
            )
            assert weighted_sum == 0 or signature >> bit & 1 == (weighted_sum < 0)


def test_near_duplicate_lines_match_across_128_word_boundary(spark):
    words = random_text(random.Random(29), 88).split() + ["repeated"] * 40
    df = create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join([*words, "repeated"]))]
    )
    signatures = collect_signatures(df)
    assert signatures[1, 0] == signatures[2, 0]
    assert {row.doc_id: row.removed_lines for row in dedup_lines(df).collect()} == {
        1: [],
        2: [0],
    }


def test_dedup_lines_matches_brute_force(spark):
    rng = random.Random(8)
    originals = [random_text(rng, size) for size in (3, 8, 15, 30, 30, 60)]
    lines = [
        add_typos(rng, line, rng.randint(0, 4)) for line in originals for _ in range(25)
    ]
    lines += [" ".join(rng.sample(originals[3].split(), 30)) for _ in range(5)] + [
        random_text(rng, 12) for _ in range(45)
    ]
    rng.shuffle(lines)
    lines_by_doc = {doc_id: lines[5 * doc_id : 5 * doc_id + 5] for doc_id in range(40)}
    df = create_documents_df(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()],
    )
    signatures = collect_signatures(df)

    def is_near_duplicate(first: tuple[int, int], second: tuple[int, int]) -> bool:
        a, b = (
            normal_form(lines_by_doc[doc_id][line_number])
            for doc_id, line_number in (first, second)
        )
        return 5 * edit_distance(a, b) <= max(len(a), len(b))

    components = components_by_node(
        signatures,
        [pair for pair in combinations(signatures, 2) if is_near_duplicate(*pair)],
    )
    assert (
        len({min(component) for component in components.values()})
        < len(set(map(normal_form, lines))) - 20
    )
    for row in dedup_lines(df).collect():
        keep_mask = [
            min(components[row.doc_id, line_number]) == (row.doc_id, line_number)
            for line_number in range(5)
        ]
        assert row.removed_lines == [
            line_number for line_number in range(5) if not keep_mask[line_number]
        ]
        assert row.text == "\n".join(
            line for line, keep in zip(lines_by_doc[row.doc_id], keep_mask) if keep
        )


@pytest.mark.parametrize("percent", [80, 60])
def test_deduplicates_all_pairs_within_edit_distance_threshold(spark, percent):
    # Synthetic lines, each paired with a copy that has evenly spaced edits just within or just over the threshold.
    rng = random.Random(25)
    pairs = []
    for size in [*range(3, 32), 60, 129, 400]:
        for num_deleted, num_inserted in ((1, 1), (1, 0), (0, 1)):
            max_edits = size * (100 - percent) // (100 if num_deleted else percent)
            for num_edits in {1, max_edits, max_edits + 1}:
                line = [f"w{rng.getrandbits(40)}" for _ in range(size)]
                edited_line = list(line)
                for edit_index in reversed(range(num_edits)):
                    start = (2 * edit_index + 1) * size // (2 * num_edits)
                    edited_line[start : start + num_deleted] = [
                        f"x{rng.getrandbits(40)}"
                    ] * num_inserted
                pairs.append((line, edited_line))
    df = create_documents_df(
        spark, enumerate("\n".join(map(" ".join, pair)) for pair in pairs)
    )
    result = dedup_lines(df, LineSimilarity(min_percent=percent)).collect()
    assert {row.doc_id: row.removed_lines for row in result} == {
        doc_id: (
            [1]
            if 100 * edit_distance(*pair) <= (100 - percent) * max(map(len, pair))
            else []
        )
        for doc_id, pair in enumerate(pairs)
    }


def test_shuffles_far_fewer_rows_than_input_words(spark, tmp_path):
    # Synthetic lines totalling 100,000 words, plus an edited copy of the first line.
    lines = [" ".join(f"w{line}x{word}" for word in range(500)) for line in range(200)]
    df = create_documents_df(spark, enumerate([*lines, f"new {lines[0]}"]))
    with event_log(spark, tmp_path) as log:
        assert [
            row.doc_id for row in dedup_lines(df).collect() if row.removed_lines
        ] == [200]
    assert count_shuffled_rows(log) < 10_000


def test_computes_line_signatures_without_shuffling_full_documents(
    spark, session_with, tmp_path
):
    # Synthetic documents, each with one of 20 near-duplicate lines, padded with 1 MB of random punctuation in total.
    rng = random.Random(31)
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prefix = random_text(rng, 20)
    docs_path = str(tmp_path / "documents")
    texts = [
        f"{prefix} end{index}\n{''.join(rng.choices('!#%&()*+,-./:;<=>?', k=50_000))}"
        for index in range(20)
    ]
    create_documents_df(session, enumerate(texts)).write.parquet(docs_path)
    with event_log(spark, tmp_path) as log:
        result = dedup_lines(session.read.parquet(docs_path))
    assert sorted(
        row.doc_id for row in result.collect() if row.removed_lines == [0]
    ) == list(range(1, 20))
    task_metrics = filter(
        None,
        (json.loads(line).get("Task Metrics") for line in log.read_text().splitlines()),
    )
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )
        < 500_000
    )


def test_deduplicates_lines_with_colliding_handles_or_only_common_ngrams(
    spark, monkeypatch
):
    # Synthetic groups of 1, 2 and 12 lines. Lines within a group differ only in their last word.
    monkeypatch.setattr(line_dedup, "HANDLE_MASK", 7)
    sizes = [1, 2, 12] * 3
    prefixes = [
        " ".join(f"w{group}x{word}" for word in range(5 + 3 * group))
        for group in range(len(sizes))
    ]
    texts = [
        "\n".join(f"{prefix} end{index}" for index in range(size))
        for prefix, size in zip(prefixes, sizes)
    ]
    actual = {
        row.doc_id: row.removed_lines
        for row in dedup_lines(create_documents_df(spark, enumerate(texts))).collect()
    }
    assert actual == {doc_id: list(range(1, size)) for doc_id, size in enumerate(sizes)}


def test_lines_sharing_boilerplate_produce_few_candidate_pairs(spark, monkeypatch):
    # Synthetic lines with a shared 60-word suffix. They match with up to 15 unique words each, but not with 17.
    boilerplate = " ".join(f"common{word}" for word in range(60))
    unique_word_counts = [10, 17] * 150
    lines = [
        " ".join([*(f"w{line}x{word}" for word in range(count)), boilerplate])
        for line, count in enumerate(unique_word_counts)
    ]
    original_confirm = line_dedup._confirm
    pair_counts = []

    def confirm_spy(similarity, known_lines, pairs):
        pair_counts.append(pairs.count())
        return original_confirm(similarity, known_lines, pairs)

    monkeypatch.setattr(line_dedup, "_confirm", confirm_spy)
    result = dedup_lines(create_documents_df(spark, enumerate(lines))).collect()
    assert sorted(row.doc_id for row in result if row.removed_lines) == list(
        range(2, len(lines), 2)
    )
    assert sum(pair_counts) < math.comb(len(lines), 2) / 10


def test_ngram_rank_is_a_single_long_ordered_rarest_first(spark):
    rows = [
        (count, ngram_hash)
        for count in (2, 3, 4, 20, 21, 10**6, 10**15)
        for ngram_hash in (0, 2**20, 2**62, -(2**63), -1)
    ]
    ranks = [
        row[0]
        for row in spark.createDataFrame(rows, "count long, run long")
        .select(line_dedup._rank())
        .collect()
    ]
    assert ranks == sorted(set(ranks))


def test_signatures_at_hamming_distance_three_share_a_bucket_key():
    masks = LineSimilarity().masks()
    for bits in combinations(range(64), 3):
        assert not all(sum(1 << bit for bit in bits) & mask for mask in masks)


def test_ignores_case_punctuation_and_whitespace_but_not_word_order(spark):
    rows = [
        (2, "ACCEPT   all cookies\r\n\n}\nall cookies accept\n}\nÉté 2024"),
        (1, "Accept all cookies!\nown line\n- own LINE -\n"),
        (3, "accept, all, cookies\nété 2024\nété 2025"),
    ]
    assert {
        row.doc_id: row.text
        for row in dedup_lines(create_documents_df(spark, rows)).collect()
    } == {
        1: "Accept all cookies!\nown line\n",
        2: "\n}\nall cookies accept\n}\nÉté 2024",
        3: "été 2025",
    }


def test_edge_case_rows_and_very_long_lines(spark):
    long_line = random_text(random.Random(9), 100_000)
    rows = [*EDGE_CASE_ROWS, (1, long_line)]
    result = dedup_lines(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, (2, long_line[:-3] + "q")])
        )
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [*rows, (2, "")]
    )
    assert {row.n_lines for row in result if row.doc_id in (9001, 9002)} == {0}


def test_only_occurrences_lines_and_members_are_on_disk_when_linking_starts(
    spark, tmp_path, monkeypatch
):
    original_linked_groups = line_dedup.linked_groups
    scratch_paths = []

    def linked_groups_spy(*args):
        scratch_paths.extend(tmp_path.iterdir())
        return original_linked_groups(*args)

    monkeypatch.setattr(
        "vouchlens.sources.scratch.scratch_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(line_dedup, "linked_groups", linked_groups_spy)
    dedup_lines(create_documents_df(spark, [(1, random_text(random.Random(3), 20))]))
    assert len(scratch_paths) == 3


def test_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
