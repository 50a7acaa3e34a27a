import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    edge_case_rows,
    random_text,
    replace_words,
)
from ticksentry.llm import compact_windows as windows_module
from ticksentry.llm import queries
from ticksentry.llm.compact_windows import (
    PassageRule,
    find_matching_intervals,
    compact_windows,
)
from ticksentry.llm.corpus import read_table
from ticksentry.llm.passages import choose_probes, find_shared_passages
from ticksentry.llm.substring_dedup import remove_repeated_passages
from ticksentry.llm.words import mix64, hash_shingles

DEFAULT_RULE = PassageRule()
SHORT_PASSAGE_RULE = PassageRule(min_words=6, shingle_words=1, hashes=4, min_agreeing=3)


def find_covering_windows(windows: np.ndarray, first: int, last: int) -> np.ndarray:
    """Return the compact windows that represent the subsequence from ``first`` to ``last``, inclusive."""
    ties_start = windows["at"]
    ties_end = windows["at"] + windows["ties"]
    in_bounds = (ties_start - windows["before"] <= first) & (
        last <= ties_end + windows["after"]
    )
    return windows[in_bounds & (ties_start <= last) & (first <= ties_end)]


@pytest.mark.parametrize("alphabet", [2, 9, 10**6])
def test_window_keys_match_min_hashes_of_every_long_subsequence(alphabet):
    tokens = mix64(
        np.random.default_rng(alphabet).integers(1, alphabet + 1, 130).astype(np.uint64)
    )
    starts = np.array([0, 60, 60, 64])
    ends = np.array([60, 60, 64, 130])
    windows = compact_windows(tokens, starts, ends, SHORT_PASSAGE_RULE)
    hashes = tokens * (mix64(np.arange(1, 5, dtype=np.uint64)) | 1)[:, None]
    for doc_index, (start, end) in enumerate(zip(starts, ends)):
        for first, last in (
            (first, last) for last in range(end - start) for first in range(last - 4)
        ):
            expected = mix64(
                hashes[:, start + first : start + last + 1].min(axis=1)
            ).view(np.int64)
            assert (
                find_covering_windows(
                    windows[windows["doc"] == doc_index], first, last
                )["key"].tolist()
                == expected.tolist()
            )


def test_interval_join_covers_subsequences_with_enough_matching_windows():
    rng = np.random.default_rng(0)
    windows = compact_windows(
        mix64(np.arange(1, 901, dtype=np.uint64)),
        np.array([0]),
        np.array([900]),
        SHORT_PASSAGE_RULE,
    )
    windows = windows[
        (rng.random(len(windows)) < 0.3) & (windows["before"] + windows["after"] < 60)
    ]
    spans = [
        range(first, first + length)
        for length in (6, 12, 24, 48)
        for first in range(901 - length)
    ]
    expected = {
        pos
        for span in spans
        if len(find_covering_windows(windows, span[0], span[-1])) >= 3
        for pos in span
    }
    intervals = find_matching_intervals(
        windows, np.zeros(len(windows), int), SHORT_PASSAGE_RULE, margin=0
    )
    assert {
        pos for lo, hi in intervals.T for pos in range(lo, hi)
    } == expected and 50 < len(expected) < 850


def test_shared_passages_report_exact_similarity_and_respect_thresholds():
    def find_passages(length: int, changed_positions: list[int]) -> list[tuple]:
        tokens = np.arange(length, dtype=np.uint32)
        source_tokens = np.append(
            np.arange(900, 910),
            np.where(np.isin(tokens, changed_positions), tokens + 1000, tokens),
        ).astype(np.uint32)
        return list(
            find_shared_passages(
                hash_shingles(tokens, 5), hash_shingles(source_tokens, 5), DEFAULT_RULE
            )
        )

    assert find_passages(50, []) == [(0, 46, 10, 1)] and find_passages(49, []) == []
    assert (
        find_passages(50, [20]) == [(0, 46, 10, 41 / 51)]
        and find_passages(60, [20, 40]) == []
    )
    assert find_passages(200, [50, 100, 150]) == [(0, 196, 10, 181 / 211)]
    assert find_passages(200, list(range(70, 200, 10))) == [(0, 76, 10, 71 / 81)]


def test_probes_only_rare_shingles_when_common_ones_cannot_form_a_passage():
    doc_frequencies = np.array([10**6] * 44 + [2, 3])
    assert choose_probes(np.arange(46), doc_frequencies, 8, DEFAULT_RULE).tolist() == [
        44,
        45,
    ]
    assert (
        choose_probes(np.arange(45), doc_frequencies[:45], 8, DEFAULT_RULE).tolist()
        == []
    )


def test_removes_injected_duplicates_and_handles_edge_cases(
    spark, either_scale, monkeypatch
):
    monkeypatch.setattr(windows_module, "FAN_OUT_BITS", 2)
    monkeypatch.setattr(windows_module, "CROWD", 2)
    passage = random_text("passage", 120)
    hidden_passage = random_text("hidden", 50)
    boilerplate = random_text("line", 47)

    def embed_in_document(id_: int, body: str) -> str:
        return f"😀{id_} {random_text(id_, 40)} a{id_}\n{body} z{id_} {random_text(-id_, 30)}"

    duplicates = {
        101: passage,
        102: passage.upper().replace(" ", "\t "),
        103: replace_words(passage, 30, 90),
        400: hidden_passage,
    }
    retained = {
        100: passage,
        104: " ".join(passage.split()[:49]),
        105: replace_words(passage, *range(0, 120, 8)),
    }
    # Every shingle of the hidden passage first occurs in a partial copy, and many partial copies precede the full one.
    retained |= {
        id_: " ".join(hidden_passage.split()[id_ % 2 : 49 + id_ % 2])
        for id_ in range(200, 300)
    } | {399: hidden_passage}
    retained |= {id_: boilerplate for id_ in range(500, 600)}
    rows = [
        (id_, embed_in_document(id_, body))
        for id_, body in (duplicates | retained).items()
    ]
    expected = [
        (id_, embed_in_document(id_, ""), len(body.split()))
        for id_, body in duplicates.items()
    ]
    expected += [
        (id_, embed_in_document(id_, body), 0) for id_, body in retained.items()
    ]
    full_duplicates = [
        (20, random_text("same id", 60)),
        (20, random_text("same id", 60)),
        (21, random_text("long", 120_000)),
    ]
    full_duplicates += [(22, " ".join(["echo"] * 70)), (20, random_text("twice", 60))]
    rows += edge_case_rows() + full_duplicates
    expected += [
        (id_, "", 70) if id_ is None and text else (id_, text or "", 0)
        for id_, text in edge_case_rows()
    ]
    expected += [(id_, "", len(text.split())) for id_, text in full_duplicates]

    result = remove_repeated_passages(
        create_corpus_df(spark, random.Random(0).sample(rows, len(rows)))
    ).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    matches_by_id = {
        row.doc_id: [match[2:] for match in row.passages] for row in result
    }
    assert (matches_by_id[103], matches_by_id[400]) == (
        [(100, 42, 106 / 126)],
        [(399, 42, 1)],
    )
    assert {row.doc_id for row in result if row.shares_passage} == {
        *duplicates,
        100,
        399,
        None,
        4,
        5,
        8,
        10,
        20,
        21,
        22,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).count() == 0


def assert_dedup_sound_and_complete(texts: dict[int, str], result: list) -> None:
    def hash_ngrams(words: list[str], size: int) -> list[int]:
        return [hash(tuple(words[i : i + size])) for i in range(len(words) - size + 1)]

    result, seen_ngrams = sorted(result), set()
    assert [row.doc_id for row in result] == sorted(texts)
    for row in result:
        text = texts[row.doc_id].lower()
        for passage in row.passages:
            shingle_counts = Counter(
                hash_ngrams(text[passage.start : passage.end].split(), 5)
            )
            source_words = (
                texts[passage.source_id]
                .lower()
                .split()[passage.source_word :][: 4 + int(shingle_counts.total() / 0.8)]
            )
            assert (
                passage.source_id < row.doc_id
                and shingle_counts.total() >= 46
                and passage.similarity >= 0.8
            )
            assert (
                shingle_counts & Counter(hash_ngrams(source_words, 5))
            ).total() >= passage.similarity * shingle_counts.total()
        retained_spans = zip(
            [0, *(passage.end for passage in row.passages)],
            [*(passage.start for passage in row.passages), None],
        )
        assert not any(
            seen_ngrams.intersection(hash_ngrams(text[start:end].split(), 50))
            for start, end in retained_spans
        )
        seen_ngrams.update(hash_ngrams(text.split(), 50))


def test_sample_dedup_is_sound_and_complete(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.repeated_passages(spark, data_dir).collect()
    assert_dedup_sound_and_complete(texts, result)


def test_synthetic_dedup_is_sound_and_complete_with_high_recall_at_min_similarity(
    spark,
):
    rng = random.Random(1)
    word_pool = random_text("pool", 900).split()

    def random_fragment() -> list[str]:
        start = rng.randrange(len(word_pool))
        length = rng.choice([12, 30, 48, 52, 60])
        repeated_words = word_pool[start % 5 :][: rng.choice([1, 3, 20])] * 60
        return rng.choice(
            [
                word_pool[start:],
                word_pool[start:],
                repeated_words,
                random_text(rng.random(), rng.choice([1, 9])).split(),
            ]
        )[:length]

    texts = {
        id_: " ".join(
            word for _ in range(rng.randint(1, 6)) for word in random_fragment()
        )
        for id_ in range(500)
    }
    texts |= {1000 + seed: random_text(seed, 50) for seed in range(200)}
    texts |= {
        2000 + seed: replace_words(random_text(seed, 50), 5 + seed % 40)
        for seed in range(200)
    }
    result = remove_repeated_passages(
        create_corpus_df(spark, list(texts.items()))
    ).collect()
    assert_dedup_sound_and_complete(texts, result)
    assert (
        sum(row.removed_words == 50 for row in result if row.doc_id >= 2000)
        >= 0.9 * 200
    )
