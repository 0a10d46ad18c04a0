"""Corpus operators over documents, against brute force, library results and round trips."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from math import log

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import bpe_codec, chunk_fingerprints, decontamination, near_duplicates, quality_model, suffix_arrays, token_counts
from starmart.llm.shingles import document_frequencies, shingle_hashes, weighted_shingles, word_hashes
from starmart.llm.vocabulary import SPLIT_PATTERN, read_merges, read_ranks, vocabulary_path
from starmart.session import materialize

#: The columns after ``n_chars`` have names that operators use inside.
INNER = ["node", "spans", "text_hash", "row", "row_text", "row_key", "own_key", "key", "leaking"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in INNER)


def words(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abdeghilmnoprstu", k=source.randint(2, 8))) for _ in range(count))


LONG = words(1, 400)
#: Made-up documents: null and empty texts, a repeated row, equal and near copies, a null key, special strings, and text without spaces.
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace(LONG.split()[50], "changed", 1)), (4, None), (5, ""), (5, ""), (6, words(2, 300)), (None, words(3, 60)),
    (7, "It's  <|endoftext|> 12,5 % of\n\n we'll é日本語🙂 \t x"), (8, "ab" * 2500), (9, words(4, 90) + " " + LONG[:700]), (10, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(key, text, "en", "made up", len(text or ""), *INNER) for key, text in TEXTS], SCHEMA)


def by_key(df, *columns):
    return sorted((tuple(row[c] for c in columns) for row in df.collect()), key=str)


def test_encoding_equals_the_library_and_decodes(docs):
    tokens = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    expected = []
    for key, text in TEXTS:
        ids = library.encode_ordinary(text or "")
        expected.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    found = bpe_codec.encode_digests(docs, tokens)
    assert by_key(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=str)
    whole = bpe_codec.encode_column(docs, tokens)
    assert whole.columns == [*docs.columns, "token_ids"]
    assert by_key(whole, "doc_id", "token_ids") == sorted(((key, library.encode_ordinary(text or "")) for key, text in TEXTS), key=str)


def test_token_counts_equal_the_library_at_every_prefix(docs):
    path = vocabulary_path("byte_bpe_50k.json")
    merges, special = read_merges(path)
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False))
    found = token_counts.count_tokens(docs, merges, special, 100)
    expected = [(key, len((text or "").encode()), count(text or ""), count(text or "") > 100) for key, text in TEXTS]
    assert by_key(found, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected, key=str)
    text = "don't  stop \n\n at 1234 thinning'll  "
    table = token_counts.PrefixCounter(tuple(merges), tuple(special)).table(text)
    assert [table.tokens_at(n) for n in range(len(text) + 1)] == [count(text[:n]) for n in range(len(text) + 1)]
    assert count(text[: table.fits(5)]) <= 5


def test_fingerprints_follow_the_next_document(docs):
    found = {(row.doc_id, row.n_chars): row for row in chunk_fingerprints.fingerprint_documents(docs).collect()}
    assert chunk_fingerprints.fingerprint_documents(docs).count() == len(TEXTS)
    assert found[1, len(LONG)].fingerprint == found[2, len(LONG)].fingerprint and found[2, len(LONG)].near_next == 1.0
    third = len(LONG) // 3
    near = TEXTS[2][1]
    assert found[3, len(near)].near_next > 0.9 and 0.5 < found[1, len(LONG)].near_edited < 0.75
    text = words(2, 300)  # document 6 is followed by 5, which is empty
    assert found[6, len(text)].edited_sha256 == hashlib.sha256(text[: len(text) - len(text) // 3].encode()).hexdigest()
    assert found[2, len(LONG)].edited_sha256 == hashlib.sha256((LONG[: len(LONG) - third] + LONG[:third]).encode()).hexdigest()


@pytest.mark.parametrize("shard", [5_000, 2])
def test_repeated_bytes_equal_brute_force(docs, monkeypatch, shard):
    monkeypatch.setattr(suffix_arrays.repeated_spans, "__defaults__", (shard,))
    length, raw = 400, [(text or "").encode() for _, text in TEXTS]
    seen = Counter(data[at : at + length] for data in raw for at in range(len(data) - length + 1))
    expected = []
    for (key, _), data in zip(TEXTS, raw):
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if seen[data[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected.append((key, len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    assert by_key(suffix_arrays.repeated_bytes(docs, length), "doc_id", "n_bytes", "n_removed", "kept_sha256") == sorted(expected, key=str)


def test_equal_suffixes_keep_the_order_of_rows():
    # Made-up rows that end alike: the first fills the width, the others are shorter.
    rows = [(start + words(80, 20)[-90:]).encode() for start in ("a longer start ", "start ", "")]
    lengths = np.array([len(row) for row in rows])
    width = int(lengths.max())
    laid = np.frombuffer(b"".join(row.ljust(width, b"\0") for row in rows), np.uint8).reshape(-1, width)
    order = suffix_arrays.suffix_order(laid, lengths)
    suffixes = [(rows[at // width][at % width :], at) for at in order.tolist()]
    assert suffixes == sorted(suffixes)
    found = suffix_arrays.common_prefixes(laid, lengths, order, width, width)[order].tolist()
    assert found == [0, *(len(os.path.commonprefix([one, other])) for (one, _), (other, _) in zip(suffixes, suffixes[1:]))]


def test_hashes_of_strings_do_not_depend_on_their_place():
    data = np.frombuffer((words(70, 9000) + words(71, 300) + words(72, 500) + words(71, 300)).encode(), np.uint8)
    size = len(words(71, 300))
    first, second = len(words(70, 9000)), len(data) - size
    hashes = suffix_arrays.StringHashes(data)
    assert second > 2 * suffix_arrays.BLOCK
    starts = np.array([first, second, 5])
    one, other, third = hashes.of(starts, starts + size)
    assert one == other == suffix_arrays.StringHashes(data[first : first + size]).of(np.array([0]), np.array([size]))[0] != third


def test_strings_shared_with_rows_without_a_key_go(spark):
    shared = words(40, 150)[:500]
    rows = [(None, f"{words(41, 90)} {shared} {words(42, 90)}"), (1, f"{words(43, 90)} {shared} {words(44, 90)}"), (2, words(45, 200))]
    found = suffix_arrays.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    removed = {row.doc_id: row.n_removed for row in found.collect()}
    assert removed[None] == removed[1] >= 500 and removed[2] == 0


def test_cut_texts_keep_rows_and_columns(docs):
    cut = suffix_arrays.without_repeats(docs, 400)
    assert cut.columns == docs.columns and cut.count() == len(TEXTS)
    left = {row.doc_id: row.text for row in cut.collect()}
    assert left[1] == "" and left[6] == words(2, 300) and left[4] is None
    assert cut.select(INNER).distinct().collect() == [tuple(INNER)]


def test_passages_are_measured_in_words(spark):
    short = " ".join(word[:2] for word in words(50, 51).split())  # 152 bytes
    long = " ".join(word * 4 for word in words(51, 50).split())  # one word less, but over 400 bytes
    around = [words(60 + n, 30) for n in range(8)]
    texts = [f"{around[0]} {short} {around[1]}", f"{around[2]} {short} {around[3]}", f"{around[4]} {long} {around[5]}", f"{around[6]} {long} {around[7]}", None]
    df = spark.createDataFrame([(n, text, len(text or "")) for n, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()}
    assert left == {0: f"{around[0]} {around[1]}", 1: f"{around[2]} {around[3]}", 2: texts[2], 3: texts[3]}


def test_passages_take_one_python_worker_per_task(docs, monkeypatch):
    plans = []

    def noted(df, purpose, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose, **options)

    monkeypatch.setattr(suffix_arrays, "materialize", noted)
    noted(corpus_pipeline.cut_repeated_passages(docs.sparkSession, docs, ""), "cut")
    assert [plan.count("ArrowEvalPython") for plan in plans] == [0] * (len(plans) - 1) + [1]


def test_near_duplicate_groups(docs):
    groups = {row.doc_id: (row.group_id, row.group_size) for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups[1] == groups[2] == groups[3] == (1, 3)
    assert groups[4] == groups[5] == (4, 3) and groups[6] == (6, 1) and groups[None] == (None, 1)
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter([1, 4, 6, None, 7, 8, 9, 10])
    assert kept.select(INNER).distinct().collect() == [tuple(INNER)]


def test_groups_of_barely_similar_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", 7)
    monkeypatch.setattr(near_duplicates, "LATER_LEADERS", 3)
    texts = []
    for n in range(90):  # made-up copies of two originals, each with its own changes
        copy = words(30 + n % 2, 150).split()
        for at in random.Random(n).sample(range(150), n % 7):
            copy[at] = f"new{n}"
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = document_frequencies(df)
    shingles = [dict(zip(*map(np.ndarray.tolist, weighted_shingles(text, weights)))) for text in texts]
    bands = [set(near_duplicates.band_keys(*weighted_shingles(text, weights)).tolist()) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = sum(min(shingles[a][s], shingles[b][s]) for s in shingles[a].keys() & shingles[b].keys())
            if texts[a] == texts[b] or bands[a] & bands[b] and shared / (sum(shingles[a].values()) + sum(shingles[b].values()) - shared) >= near_duplicates.SIMILARITY:
                low, high = sorted((group[a], group[b]))
                group = [low if own == high else own for own in group]
    assert len(set(group)) > 5
    found = near_duplicates.near_duplicate_groups(df)
    assert by_key(found, "doc_id", "group_id") == sorted(enumerate(group), key=str)


def test_similar_texts_share_bands_as_often_as_expected():
    base = words(7, 300).split()
    hits = 0
    for seed in range(40):
        other = list(base)
        for at in random.Random(seed).sample(range(300), 6):
            other[at] = f"new{seed}"
        sets = [np.unique(shingle_hashes(word_hashes(" ".join(text)))) for text in (base, other)]
        keys = [near_duplicates.band_keys(s, np.ones(len(s), np.float32)) for s in sets]
        hits += bool((keys[0] == keys[1]).any())
    assert hits >= 39


def test_benchmark_items_are_found_with_edits(spark, docs):
    item, changed = words(11, 40), words(11, 40).split()
    changed[20:22] = ["other"]
    rows = [(21, f"{words(12, 50)} {item} {words(13, 50)}"), (22, f"{words(14, 30)} {' '.join(changed)}"), (23, words(15, 200))]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, words(16, 30))], "item_id long, text string")
    found = decontamination.benchmark_matches(more, benchmark)
    assert by_key(found, "doc_id", "item_id", "edits") == [(21, 1, 0), (22, 1, 2)]
    assert decontamination.benchmark_matches(more, benchmark.where("item_id = 2")).count() == 0


def test_items_are_found_wherever_their_edits_are(spark):
    rows, items, expected = [], [], []
    for size in (1, 2, 5, 9, 14, 40, 300):  # made-up items, each with the most edits allowed at its beginning, middle and end, and spread out
        item, most = words(700 + size, size).split(), size // 5
        items.append((size, " ".join(item)))
        for way, places in enumerate((range(most), range(size // 2 - most // 2, size // 2 - most // 2 + most), range(size - most, size), range(2, size, 5))):
            changed = [f"new{at}" if at in list(places)[:most] else word for at, word in enumerate(item)]
            rows.append((size * 10 + way, f"{words(800 + size, 30)} {' '.join(changed)} {words(900 + size, 30)}"))
            expected.append((size * 10 + way, size))
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(row.doc_id, row.item_id): row.edits for row in found.collect()}
    assert set(expected) <= set(pairs)
    assert all(pairs[key, size] <= size // 5 for key, size in expected)


def test_matches_equal_a_search_of_all_windows(spark):
    source, items, rows = random.Random(3), [], []
    for n in range(30):  # made-up items, and documents that hold some with random edits
        items.append((n, words(2000 + n, source.choice([3, 6, 10, 25, 60]))))
    for n in range(150):
        item = items[n % 30][1].split()
        for _ in range(source.randint(0, len(item) // 4)):
            at = source.randrange(len(item))
            item[at : at + source.randint(0, 1)] = [f"x{at}"] * source.randint(0, 1)
        rows.append((n, f"{words(3000 + n, 40)} {' '.join(item)} {words(4000 + n, 40)}"))
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = set()
    for key, text in rows:
        for number, item in items:
            edits = min(decontamination.window_edits(item.split(), text.split()))
            if edits <= len(item.split()) // 5:
                expected.add((key, number, edits))
    pairs = {(row.doc_id, row.item_id, row.edits) for row in found.collect()}
    assert len(expected) > 80 and pairs <= expected and len(pairs) >= 0.99 * len(expected)


def test_window_edits_equal_the_distance_table():
    source = random.Random(5)
    for _ in range(200):
        item, text = ([source.randrange(4) for _ in range(source.randint(1, 12))] for _ in range(2))
        for start, edits in enumerate(decontamination.window_edits(item, text)):
            row = list(range(len(text) - start + 1))
            for number, word in enumerate(item, 1):
                above, row = row, [number]
                for at, other in enumerate(text[start:]):
                    row.append(min(above[at + 1] + 1, row[at] + 1, above[at] + (word != other)))
            assert edits == min(row)


def test_quality_model_rejects_noise_and_keeps_unseen_good_text(spark):
    good = [(n, words(100 + n, 80), "en") for n in range(120)]
    noise = [(1000 + n, " ".join(w.upper() + "!!" for w in words(500 + n, 80).split()), "en") for n in range(10)]
    odd = [(2000, None, "en"), (2001, "", None), (2002, words(999, 80), None)]
    documents = spark.createDataFrame(good + noise + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, 1, 0) for n in range(60)] + [(1000, 0, 0)], "doc_id long, quality int, toxic int")
    keep = {row.doc_id: row.keep for row in quality_model.classify_quality(documents, labels).collect()}
    assert sum(keep[n] for n in range(60, 120)) >= 54 and keep[2002]
    assert not any(keep[1000 + n] for n in range(10)) and not keep[2000] and not keep[2001]


def test_spelling_probabilities_are_joined_as_a_table(spark):
    size, order = quality_model.SYMBOLS, quality_model.ORDER
    seen = Counter(n for seed in range(20) for n in quality_model.grams(words(seed, 40)).tolist())
    asked = dict.fromkeys(quality_model.grams("Unseen QUERIES, 1234 times over").tolist(), 0) | seen
    counts = spark.createDataFrame(list(asked.items()), "gram long, n long")
    levels = {order: seen}
    for shorter in range(order - 1, 0, -1):
        levels[shorter] = Counter(gram % size**shorter for gram in levels[shorter + 1])
    cuts = {k: quality_model.discounts(spark.createDataFrame(list(level.items()), "gram long, n long")) for k, level in levels.items()}

    def probability(gram, k):
        if not k:
            return 1 / size
        rest, level = probability(gram % size ** (k - 1), k - 1), levels[k]
        context = [n for n in (level.get(gram // size * size + last, 0) for last in range(size)) if n]
        own = level.get(gram, 0)
        cut = lambda n: cuts[k][min(n, 3) - 1]
        return ((own - cut(own) if own else 0) + sum(map(cut, context)) * rest) / sum(context) if context else rest

    found = {row.gram: row.log_p for row in quality_model.log_probabilities(counts).collect()}
    assert found.keys() == asked.keys()
    assert all(abs(found[gram] - log(probability(gram, order))) < 1e-9 for gram in asked)


def test_quality_model_without_trusted_text(spark):
    documents = spark.createDataFrame([(1, "some words", "en"), (1, "some words", "en"), (None, "", None)], "doc_id long, text string, lang string")
    judged = quality_model.classify_quality(documents, spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int"))
    assert Counter((row.doc_id, row.keep) for row in judged.collect()) == {(1, True): 2, (None, False): 1}


def test_rare_words_are_judged_by_the_words_of_trusted_text(spark):
    # Made-up texts: one word that no trusted text has, in an otherwise good text, and one as odd that many have.
    good = [(n, words(100 + n, 80) + " xyzzyq" * (n % 2), "en") for n in range(300)]
    odd = [(1000 + n, f"{words(900 + n, 40)} qzjxvkw {words(950 + n, 40)}", "en") for n in range(10)]
    documents = spark.createDataFrame(good + odd, "doc_id long, text string, lang string").withColumn("text_hash", F.lit("own"))
    labels = spark.createDataFrame([(n, 1, 0) for n in range(200)], "doc_id long, quality int, toxic int")
    kept = quality_model.good_documents(documents, labels)
    assert kept.columns == documents.columns
    ids = {row.doc_id for row in kept.collect()}
    assert not ids & set(range(1000, 1010)) and len(ids & set(range(200, 300))) >= 95


def test_toxic_documents_go_and_good_ones_stay(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_model.classify_quality(documents, labels).join(labels, "doc_id").toPandas()
    good, toxic = judged[(judged.quality == 1) & (judged.toxic == 0)], judged[(judged.quality == 1) & (judged.toxic == 1)]
    assert good.keep.mean() >= 0.97 and toxic.keep.mean() <= 0.25


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    merges, special = read_merges(vocabulary_path("byte_bpe_50k.json"))
    tokens = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        bpe_codec.encode_digests(none, tokens), token_counts.count_tokens(none, merges, special, 5), chunk_fingerprints.fingerprint_documents(none),
        suffix_arrays.repeated_bytes(none), near_duplicates.near_duplicate_groups(none), decontamination.benchmark_matches(docs, benchmark),
        quality_model.classify_quality(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_documents_with_leaks_go_with_all_their_columns_kept(spark, docs, tmp_path):
    spark.createDataFrame([(1, words(2, 300))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert Counter(row.doc_id for row in left.collect()) == Counter(key for key, _ in TEXTS if key != 6)
