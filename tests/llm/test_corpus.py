"""Corpus operators against plain versions, round trips and held-out texts, on small made-up documents with odd rows."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carecohort.llm import language, queries
from carecohort.llm.decontaminate import Windows, find_leaks
from carecohort.llm.exact import exact_duplicates
from carecohort.llm.language import identify_languages, train_languages
from carecohort.llm.lattice import PieceLattice, score_texts
from carecohort.llm.lines import patience_blocks, remove_repeated_lines, shared_passages
from carecohort.llm.mixing import mix_sources, take_mix
from carecohort.llm.near import components, find_near_duplicates
from carecohort.llm.quality import ChunkNetwork, score_quality, train_quality
from carecohort.llm.sharding import rendezvous_shard, shard_documents
from carecohort.llm.tokens import read_document, read_tokens, write_tokens
from carecohort.llm.words import ALPHANUMERIC, hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, shard int"
WORDS = ["thing", "river", "stone", "green", "walks", "under", "seven", "clock", "paper", "north", "sound", "table"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: distinct, exact and near copies, shared lines, and odd ones."""
    rng = random.Random(4)
    base = [sentence(rng, 60) for _ in range(12)]
    near = [" ".join(w if k != 7 * j % 55 else "changed" for k, w in enumerate(base[0].split())) for j in range(12)]
    passage = "\n".join(sentence(rng, 15) for _ in range(4))
    shared = [f"{sentence(rng, 8)}\n{passage}\n{sentence(rng, 8)}" for _ in range(5)]
    return [*base, *near, *shared, base[3], base[3], None, None, "", "   ", "one", "ONE", "!!! 12", "naïve café 漢字", sentence(rng, 60_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None, "clash", 9) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    mix = mix_sources(docs, weights=(3, 1, 2), share=1.5)
    rows = mix.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5), weights=(3, 1, 2), share=1.5).collect()))
    assert all(0 <= r["copies"] <= 2 for r in rows) and len(rows) == docs.count()
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    for source, (target, _) in targets.items():
        sizes = [r["size"] for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= max(sizes)
    assert take_mix(docs, mix).count() == sum(r["copies"] for r in rows)
    assert mix_sources(empty).count() == 0


def test_shards_have_gapless_slots_and_grow_without_moves(spark, docs, empty):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    rows = shard_documents(ids, [1, 1, 2]).withColumn("grown", rendezvous_shard(["doc_id"], [1, 1, 2, 1])).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert abs(sizes[2] / 5000 - 0.5) < 0.03 and all(r["grown"] in (r["shard"], 3) for r in rows)
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert shard_documents(docs, [1, 1]).count() == docs.count() and shard_documents(empty, [1]).count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_a_dictionary(docs, empty, texts, keep):
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(texts):
        groups.setdefault(text or "", []).append(k)
    rows = exact_duplicates(docs, keep=keep).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r["doc_id"]] or ""]
        assert (r["keep_id"], r["group_size"]) == ((min if keep == "smallest" else max)(group), len(group))
        assert r["kept"] == (r["doc_id"] == r["keep_id"])
    assert exact_duplicates(empty).count() == 0


def test_a_text_held_by_most_rows_is_split_and_joined(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_duplicates(rows).groupBy("group_size", "keep_id").count().filter("group_size > 1").collect()
    assert [tuple(r) for r in found] == [(3000, 1, 3000)]


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(one & sets[b])
            if both and 100 * both >= 75 * len(one | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    rows = {r["doc_id"]: r for r in find_near_duplicates(docs).collect()}
    assert [rows[k]["component_id"] for k in range(len(sets))] == label
    assert [rows[k]["n_shingles"] for k in range(len(sets))] == [len(s) for s in sets]
    assert find_near_duplicates(empty).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(k, 1) for k in range(1, 41)}


def test_leaks_match_a_plain_search(spark, docs, empty, texts):
    words = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[1][30:200].upper()), (12, "CAFÉ 漢字".replace("É", "é")), (2, None), (3, "..."), (4, "one")]
    expected = {}
    for k, text in enumerate(texts):
        own, hit, found = words.findall((text or "").encode().lower()), set(), set()
        for item, passage in items:
            wanted = words.findall((passage or "").encode().lower())
            n = min(10, len(wanted))
            windows = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for at in range(len(own) - n + 1 if n else 0):
                if tuple(own[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
        expected[k] = (len(own), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 10):
        rows = find_leaks(docs, benchmark, block_bytes=block_bytes, with_rows=True).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected
    assert all((r["clean_text"] is None) == (r["n_hit"] == 0) and r["row"]["row"] == "clash" for r in rows)
    assert find_leaks(empty, benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_tokens_come_back_as_the_tokenizer_makes_them(spark, docs, empty, texts, tmp_path):
    from tokenizers import Tokenizer

    content = tokenizer_file(queries.TOKENIZER)
    tokenizer, start = Tokenizer.from_str(content), 0
    odd = spark.createDataFrame([(900, "a  b\n\n c\t don't\r\n <|endoftext|> 🙂")], "doc_id long, text string")
    write_tokens(docs.select("doc_id", "text").union(odd), str(tmp_path / "t"), content)
    rows = {r["doc_id"]: r for r in read_tokens(spark, str(tmp_path / "t")).collect()}
    for k, text in [*enumerate(texts), (900, odd.first()["text"])]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[k]["start"], rows[k]["n_tokens"]) == (start, len(ids)) and np.frombuffer(rows[k]["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert read_document(spark, str(tmp_path / "t"), 900) == ids and read_document(spark, str(tmp_path / "t"), 901) is None
    write_tokens(empty, str(tmp_path / "e"), content)
    assert read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_lattice_sums_over_all_segmentations():
    lattice = PieceLattice([b"ab", b"a", b"abc", b" a", b"c", b" responsibilities"])
    assert b" responsibilities" in lattice.pieces

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(np.exp(lattice.score[k]) * total(word[len(p):]) for k, p in enumerate(lattice.pieces) if word.startswith(p))

    for word in (b" abcab", b"aaaa", "é".encode(), b" responsibilities"):
        assert lattice.log_chances([word])[0] == pytest.approx(np.log(total(word)))


def test_text_scores_sum_over_every_segmentation(spark):
    vocabulary = [b" a", b"b", b"ab", b" ab", b"ba", b" abab"]
    ranks = "\n".join(f"{base64.b64encode(piece).decode()} {k}" for k, piece in enumerate(vocabulary))
    pieces = vocabulary + [bytes([k]) for k in range(256) if bytes([k]) not in vocabulary]

    def ways(word: bytes) -> list[list[int]]:
        return [[k, *rest] for k, p in enumerate(pieces) if word.startswith(p) for rest in ways(word[len(p):])] if word else [[]]

    def chance(way: list[int], chances: np.ndarray) -> float:
        return float(np.prod([chances[k] for k in way]))

    texts = ["ab abab", "Ba ab ab", None, "abababa ba"]
    counts, ends = 1 / (np.arange(len(pieces)) + 10.0), 0.01
    for learned in range(3):  # the vocabulary's order, then two rounds of expected uses
        chances = counts / (counts.sum() + ends)
        if learned == 2:
            break
        counts = np.full(len(pieces), 0.01)
        for word in " ".join(t for t in texts[:2]).lower().encode().split():
            total = sum(chance(way, chances) for way in ways(b" " + word))
            for way in ways(b" " + word):
                for k in way:
                    counts[k] += chance(way, chances) / total
        ends = 3
    rows = spark.createDataFrame([(k, t, k < 3) for k, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r["score"] for r in score_texts(rows, ranks).collect()}
    end = np.log10(ends / (counts.sum() + ends))
    for k, text in enumerate(texts):
        words = (text or "").lower().encode().split()
        assert found[k] == pytest.approx(end + sum(np.log10(sum(chance(way, chances) for way in ways(b" " + w))) for w in words))


def test_words_of_any_length_are_segmented():
    lattice = PieceLattice([b"ab", b"aba", b"b", "漢".encode()])
    long = b"ab" * 20_000 + "漢字".encode() * 2000
    halves = [lattice.log_chances([word])[0] for word in (b"ab" * 3, b"ab" * 4)]
    assert np.isfinite(lattice.log_chances([long, b"ab"])).all() and halves[1] < halves[0]
    together = lattice.log_chances([b"ab" * k for k in range(1, 400)])
    assert together[::40] == pytest.approx([lattice.log_chances([b"ab" * k])[0] for k in range(1, 400, 40)])


def test_text_scores_match_plain_counts(docs, empty, texts):
    content = tokenizer_file(queries.PIECES)
    counts: Counter = Counter()
    for k, text in enumerate(texts):
        if k % 3:
            counts.update([*(text or "").encode().lower().split(), "end"])
    total, distinct = sum(counts.values()), len(counts)
    results = [{r["doc_id"]: r for r in score_texts(docs.withColumn("learn", F.col("doc_id") % 3 > 0), content, frequent=n).collect()} for n in (10, 10_000)]
    for k, text in enumerate(texts):
        tokens = [*(text or "").encode().lower().split(), "end"]
        base = sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        for rows in results:
            assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
            assert rows[k]["base_score"] == pytest.approx(base) and rows[k]["score"] == pytest.approx(results[0][k]["score"])
    assert score_texts(empty.withColumn("learn", F.lit(True)), content).count() == 0


def test_language_and_quality_on_held_out_documents(spark, docs, empty, medium_dir):
    languages = queries.document_languages(spark, medium_dir).filter("held_out").join(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    quality = queries.score_documents(spark, medium_dir).filter("held_out").join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, train_languages(docs)).collect()}
    assert len(found) == docs.count() and Counter(found.values())["und"] == 5
    assert identify_languages(docs, train_languages(empty)).filter("lang_pred <> 'und'").count() == 0
    model = train_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")), 5)
    assert score_quality(docs, model).filter("score between 0 and 1").count() == docs.count() and score_quality(empty, model).count() == 0


@pytest.mark.parametrize("name", ["channels", "filters", "offsets", "output", "bias"])
def test_quality_network_learns_along_the_slope_of_its_loss(texts, name):
    network = ChunkNetwork()
    text = texts[1].encode()

    def loss() -> float:
        return -np.log(network.score(text))

    slope = network.slopes(text, 1)[name]
    steepness = float((slope ** 2).sum())
    step = 0.002 / steepness ** 0.5
    value = network.weights[name].copy()
    network.weights[name] = (value + step * slope).astype(np.float32)
    above = loss()
    network.weights[name] = (value - step * slope).astype(np.float32)
    assert steepness > 0 and (above - loss()) / (2 * step) == pytest.approx(steepness, rel=0.05)


def test_windows_of_many_items_share_their_place():
    """Made-up items that begin alike: the common window names all of them, the others one each."""
    start = " ".join(WORDS[:10])
    windows = Windows([(f"i{k}", f"{start} number{k} and more".encode()) for k in range(2_000)] + [("short", b"river")], 10)
    text = f"here {start} ends".encode()
    hit, items = windows.search(text, *hash_words(text, ALPHANUMERIC))
    assert hit.tolist() == [False] + [True] * 10 + [False] and len(items) == 2_001
    text = f"{' '.join(WORDS[2:10])} number7 and".encode()
    assert windows.search(text, *hash_words(text, ALPHANUMERIC))[1] == {"i7"}


def test_patience_blocks_are_common_runs():
    assert patience_blocks([1, 2, 3, 9, 4, 5], [7, 1, 2, 3, 4, 5, 8]) == [(0, 1, 3), (4, 4, 2)]
    assert patience_blocks([], [1]) == [] and patience_blocks([1, 1], [1, 1]) == []


def test_shared_passages_match_all_common_runs():
    assert shared_passages([1, 2, 1, 2], [1, 2, 1, 2], [20] * 4, 30) == [0, 1, 2, 3]
    assert shared_passages([1, 2, 3, 4], [3, 4, 9, 1, 2], [20] * 5, 30) == [0, 1, 3, 4]
    rng = random.Random(8)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        words = [5 * line for line in b]
        runs = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        expected = {k for i in range(len(b)) for j in range(i + 1, len(b) + 1) if tuple(b[i:j]) in runs and sum(words[i:j]) >= 20 for k in range(i, j)}
        assert shared_passages(a, b, words, 20) == sorted(expected)


def test_repeated_passage_stays_in_its_first_document(docs, empty, texts):
    rows = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    shared = [k for k, t in enumerate(texts) if t and t.count("\n") == 5]
    assert rows[shared[0]]["text"] == texts[shared[0]]
    for k in shared[1:]:
        lines = texts[k].split("\n")
        assert rows[k]["text"] == "\n".join([lines[0], lines[5]]) and rows[k]["sources"] == [shared[0]] and rows[k]["removed_lines"] == [1, 2, 3, 4]
    assert rows[texts.index(None)]["text"] is None and len(rows) == len(texts) and remove_repeated_lines(empty).count() == 0


def test_passage_of_lines_known_from_many_documents_is_removed(spark):
    lines = [" ".join([w] * 10) for w in WORDS[:4]]
    # Each line and each two lines in a row are first in a document that lacks the passage.
    rows = [(k, "\n".join(lines[k:k + 2])) for k in range(3)] + [(3, "\n".join(["first", *lines])), (4, "\n".join([*lines, "last"]))]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k]["text"] for k in range(4)] == [text for _, text in rows[:4]]
    assert (found[4]["text"], found[4]["removed_lines"], found[4]["sources"]) == ("last", [0, 1, 2, 3], [3])


def test_languages_are_told_apart_alike_in_parts(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up languages with letters of their own.
    kinds = {f"l{k:02}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 6)) for k in range(20)}
    rows = [(k, " ".join("".join(rng.choices(letters, k=5)) for _ in range(40)), lang) for k, (lang, letters) in enumerate([*kinds.items()] * 6)]
    docs = spark.createDataFrame([*rows, (999, "12", None), (998, None, None)], "doc_id long, text string, lang string")
    results = []
    for at_once in (7, 100):
        monkeypatch.setattr(language, "AT_ONCE", at_once)
        model = train_languages(docs)
        assert model.languages == sorted(kinds) and len(model.parts()) == (3 if at_once == 7 else 1)
        results.append({r["doc_id"]: r for r in identify_languages(docs, model).collect()})
    for doc_id, _, lang in rows:
        assert results[0][doc_id]["lang_pred"] == results[1][doc_id]["lang_pred"] == lang
        assert results[0][doc_id]["score"] == pytest.approx(results[1][doc_id]["score"])
    assert results[0][999][1:] == results[0][998][1:] == ("und", 0.0, False)


def test_language_stage_drops_texts_that_read_like_no_learned_language(spark):
    rng = random.Random(6)
    clean = [sentence(rng, 40) for _ in range(200)]
    # Made-up junk: a hex dump, random letters and a sentence in a language that no document is marked with.
    junk = [rng.randbytes(200).hex(), "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400)), "Все люди рождаются свободными и равными. " * 5]
    docs = spark.createDataFrame([(k, text, "en" if k < 150 else None) for k, text in enumerate([*clean, *junk, "12 !"])], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == set(range(200))
    unmarked = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, unmarked, "").collect()} == set(range(203))


def test_rows_with_equal_or_no_ids_are_documents_of_their_own(spark):
    rng = random.Random(7)
    a, b, c, d = (sentence(rng, 40) for _ in range(4))
    docs = spark.createDataFrame([(1, a, "x"), (1, a, "x"), (1, b, "y"), (None, c, "x"), (None, d, "y"), (2, c, "x"), (3, "", "x")], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, a), (1, b), (0, d), (2, c), (3, "")])
    mix = mix_sources(docs, weights=(3, 1), share=1.5)
    taken = Counter((r["doc_id"], r["source"], r["text"] != "") for r in take_mix(docs, mix).collect())
    expected: Counter = Counter()
    for r in mix.collect():
        expected[r["doc_id"], r["source"], r["size"] > 0] += r["copies"]
    assert taken == +expected and any(doc_id is None for doc_id, _, _ in taken)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path, texts):
    spark.createDataFrame([(1, texts[1][30:200])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & {k for k, t in enumerate(texts) if not re.search(r"[^\W\d_]", t or "")}
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert tokens.count() == kept.count()


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rng = random.Random(2)
    passage = "\n".join(sentence(rng, 12) for _ in range(3))
    alone = [sentence(rng, 20) for _ in range(4)]
    rows = [(1, passage), (2, f"{alone[0]}\n{passage}"), (2, "\n".join(alone[1:])), (2, "\n".join(alone[1:])), (None, f"{alone[0]} more\n{passage}"), (None, None)]
    cleaned = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "", r["sources"]) for r in cleaned) == sorted(
        [(1, passage, []), (2, alone[0], [1]), (2, "\n".join(alone[1:]), []), (2, "\n".join(alone[1:]), []), (0, f"{alone[0]} more", [1]), (0, "", [])])


def test_documents_are_sampled_at_their_own_rates(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("s").alias("source"), (F.col("id") % 3).alias("kind"))
    mix = mix_sources(docs, share=0.5, preference=F.element_at(F.array(F.lit(0.4), F.lit(1.0), F.lit(1.6)), (F.col("kind") + 1).cast("int")))
    found = {r["kind"]: r["rate"] for r in mix.groupBy((F.col("doc_id") % 3).alias("kind")).agg(F.avg("copies").alias("rate")).collect()}
    assert found == {0: pytest.approx(0.2, abs=0.04), 1: pytest.approx(0.5, abs=0.04), 2: pytest.approx(0.8, abs=0.04)}
