"""Corpus operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, exact_dedup, jaccard_join, mixing, substring_dedup
from strata.operators.components import connected_components
from strata.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string"


def corpus() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, very common lines, and odd ones."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base, passage, line = text(150), text(40), "a line that stands in many places here"
    texts = [None, "", "  ", "one", "One", "ONE two", "é\u00a0x É", "x " * 300, base, base.upper(), base + " " + text(5)]
    for _ in range(25):
        near = base.split()
        near[draw.randrange(150)] = draw.choice(words)
        texts.append(" ".join(near))
    texts += [text(30) + "\n" + passage + "\t" + line + " " + text(20) for _ in range(12)]
    texts += [text(n) for n in (3, 12, 13, 14, 15, 15, 2000)] + ["a b c d e f g h i j k", "a b c d e f g h i j k l", "b c d e f g h i j k l"]
    rows = [(i * 3, t, "en", [None, "a", "b"][i % 3], 0, "clash", "clash") for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = corpus()
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {r[0]: r[1] for r in rows}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_are_split_at_ascii_spaces_only():
    texts = ["a b", None, "", "c\x0bd\x1ce", "é\u2003f ", "g", "h"]
    words = split_words(pa.array(texts))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in texts for w in WORD.findall(t or "")]
    assert words.counts.tolist() == [len(WORD.findall(t or "")) for t in texts]


@pytest.mark.parametrize("threshold", [(9, 10), (4, 5), (1, 2)])
def test_linked_sets_have_an_equal_part(threshold):
    draw, parts = np.random.default_rng(1), jaccard_join.Parts(threshold)
    num, den = threshold
    for size in [*range(2, 60), *draw.integers(60, 3000, 60).tolist()]:
        members = draw.integers(0, 1 << 64, size * 3, np.uint64)
        for added in range(0, size * (den - num) // num + 1, max(1, size // 20)):
            # the largest number of members that may go while the two still link
            gone = max(0, (size * den - num * (size + added)) // den)
            a, b = np.sort(members[:size]), np.sort(members[gone : size + added])
            assert np.intersect1d(parts.keys(a), parts.keys(b)).size


@pytest.mark.parametrize("n, threshold", [(3, (9, 10)), (5, (4, 5))])
def test_similar_groups_match_all_pairs(docs, n, threshold, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARED_AT_ONCE", 2)  # so that small groups are dealt over blocks too
    monkeypatch.setattr(jaccard_join, "SCANNED_AT_ONCE", 3)
    table, texts = docs
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and both * threshold[1] >= threshold[0] * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table, n, threshold).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_few_pairs_below_the_threshold_are_compared_in_full(spark):
    draw, rows = random.Random(8), []
    for i in range(0, 80, 2):
        words = [f"{draw.random()}" for _ in range(650)]
        # of 500 single words each, 425 are in both: 74 %; in every fourth pair 450: 82 %
        moved = 50 if i % 8 == 0 else 75
        rows += [(i, " ".join(words[:500])), (i + 1, " ".join(words[moved : 500 + moved]))]
    about = jaccard_join.signatures(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    side = lambda x: about.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"{x}_size"), F.col("spread").alias(f"{x}_spread"))
    pairs = side("a").join(side("b"), F.expr("a % 2 = 0 and b = a + 1"))
    kept = {r.a for r in pairs.mapInArrow(jaccard_join._possible((4, 5)), "a long, b long").collect()}
    assert kept >= set(range(0, 80, 8)) and len(kept) <= 12


def test_no_task_scans_a_whole_long_list(spark):
    lists = spark.range(60).selectExpr("7L part", "id node", "6L blocks")
    tasks = defaultdict(list)
    for r in jaccard_join.in_blocks(lists).collect():
        tasks[r.left, r.right].append((r.node, r.in_left))
    assert max(map(len, tasks.values())) < 40
    met = [tuple(sorted((a, b))) for (left, right), rows in tasks.items() for a, x in rows for b, y in rows if a < b and (left == right or x != y)]
    assert len(met) == len(set(met)) == 60 * 59 // 2


def test_lists_with_the_same_documents_are_scanned_once(spark):
    both = spark.range(40).selectExpr("id part", "explode(array(1L, 2L)) node")
    lists = both.unionByName(spark.createDataFrame([(50, 1), (50, 3), (51, 4), (51, 5)], both.schema))
    groups = spark.createDataFrame([(4, 4), (5, 4)], "node long, component long")
    left = sorted(tuple(r) for r in jaccard_join.open_lists(lists, groups).collect())
    assert left == [(0, 1, 1), (0, 2, 2), (50, 1, 1), (50, 3, 3)]


def test_repeats_go_from_all_but_the_first_document(docs):
    table, texts = docs
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    # whole rows may repeat
    found = {tuple(r) for r in substring_dedup.remove_repeats(table.unionByName(table.where("doc_id % 2 = 0"))).collect()}
    assert found == {(i, *e) for i, e in expected.items()}


def test_exact_copies(docs):
    table, texts = docs
    copies = defaultdict(list)
    for i, t in texts.items():
        copies[lower(t)].append(i)
    found = {r.doc_id: tuple(r)[1:] for r in exact_dedup.find_copies(table).collect()}
    assert found == {i: (max(c), len(c), i == max(c), hashlib.sha256(t.encode()).hexdigest()) for t, c in copies.items() for i in c}
    kept = exact_dedup.drop_copies(table.unionByName(table))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, copies.values()))
    assert kept.columns == table.columns


@pytest.mark.parametrize("last", [True, False])
def test_exact_copies_without_ids(spark, last):
    rows = [(None, "a"), (None, "A"), (None, "b"), (None, "b"), (None, "c"), (4, "C"), (5, "c"), (None, "d"), (6, "e"), (6, "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text.lower()) for r in exact_dedup.drop_copies(table, last).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, "a"), (None, "b"), (5 if last else 4, "c"), (None, "d"), (6, "e"), (6, "f")]


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(20, 40)] + [(5, i) for i in range(6, 12)] + [(7, 7), (None, 3), (5, 6)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 20 for i in range(20, 41)}, **{i: 5 for i in range(5, 12)}}


def test_mix_meets_targets(spark):
    sizes = {"a": 40, "b": 900, "c": 300, None: 60}  # weights 1, 2, 3, 1
    rows, i = [], 0
    for source, total in sizes.items():
        while total:
            size = min(total, 1 + i % 9)
            rows.append((i, " ".join("x" * size), source))
            total, i = total - size, i + 1
    table = spark.createDataFrame([*rows, (i, None, "a"), (i + 1, "", "b")], "doc_id long, text string, source string")
    out = mixing.mix_sources(table).collect()
    # a and null stop at three times their size; b and c share the rest two to three
    targets = {"a": 120.0, "b": 400.0, "c": 600.0, None: 180.0}
    for source in sizes:
        own = [r for r in out if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(abs(r.target - targets[source]) < 1e-6 and 0 <= r.taken <= 3 * r.size for r in own)
        assert sum(r.taken for r in own) == round(targets[source])
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, mixing.mix_sources(table).collect()), key=str)
    assert mixing.mixed_documents(table).columns == table.columns


def test_chat_examples_read_back(spark):
    # made-up turns that contain the template's own marks
    rows = [
        (1, 1, "user", "hi \\ <|turn|>"), (1, 2, "assistant", "</s>[INST]"), (1, 3, "user", "\\\\[\\INST]"), (1, 4, "assistant", "b\n"), (1, 5, "user", None),
        (2, 1, "system", "<|text|>"), (2, 1, "system", "<|text|>"), (3, None, None, ""), (None, 1, "assistant", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.format_examples(table).collect()
    assert sorted((str(e.conv_id), e.example) for e in examples) == [("1", 0), ("1", 1), ("1", 2), ("2", 0), ("3", 0), ("None", 0)]
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_examples(table)).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        got = found[conv]
        assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), digest(loss))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_groups(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    talk = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_examples(talk)).where(F.col("n_turns") > 0).count() == 0
