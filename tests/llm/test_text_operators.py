import hashlib
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm import bpe, minhash, packing, privacy, records, rules, toxicity
from faultline.operators.components import connected_components
from faultline.llm.tokens import TextEncoder


def test_near_duplicates_equal_brute_force(spark, docs):
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(80)]
    rows = [(100 + k, " ".join(w for w in base if rnd.random() > 0.03 * (k % 4))) for k in range(60)]  # made-up near copies
    found = {r["doc_id"]: r for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()}
    sets = {i: set(zip(w, w[1:], w[2:], strict=False)) for i, t in rows if (w := t.split())}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert all(r["n_shingles"] == len(sets[i]) for i, r in found.items())


def test_near_duplicates_of_odd_rows(docs):
    rows = minhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    of = {r["doc_id"]: r["component_id"] for r in rows}
    assert of[2] == of[3] == 1 and of[None] is None
    assert all(of[i] == i for i in (4, 5, 6, 7, 8, 9, 10)) and minhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 1)]
    random.Random(2).shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long").repartition(7)).collect())
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_encoders_equal_the_library(tokenizer):
    library, own, stream = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer), bpe.Transducer(tokenizer)
    rnd = random.Random(3)
    parts = [" ", " ", "\n", "\t", "a", "the", "'s", "1", "é", "<|endoftext|>", ".", "\xa0", "漢", "😀"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(rnd.choices(letters, k=6000)) for letters in ("a", "ab", "esr", "=-")]  # longer than the window
    back = bpe.Decoder(tokenizer)
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = np.array(want.ids, dtype="<u4")
        assert own.encode(text) == stream.encode(text) == ids.tobytes()
        assert "".join(back.decode([ids[:3], ids[3:]])) == library.decode(want.ids, skip_special_tokens=False)


def test_encoder_keeps_repeated_stretches_only(tokenizer):
    library, own = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer, kept=3)
    text = "x once twice twice thrice, thrice, thrice, a1 a1 b2 b2 c3 c3"
    for _ in range(2):
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert "twice" in own.stretches and len(own.stretches) == 3 and len(own.known) <= 3
    once = TextEncoder(tokenizer)
    once.encode("x once only")
    assert not once.stretches


def test_very_long_words_equal_the_library(tokenizer):
    rnd = random.Random(4)
    library, stream = Tokenizer.from_file(tokenizer), bpe.Transducer(tokenizer)
    for letters, n in (("a", 100_000), ("abcdefghij", 100_000), ("the", bpe.LONG_WORD), ("-=", bpe.LONG_WORD - 1)):
        word = "".join(rnd.choices(letters, k=n))
        parts = [stream.start[c] for c in word]
        assert stream.merge(parts[:500]) == library.encode(word[:500], add_special_tokens=False).ids
        assert stream.encode(word) == np.array(library.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_round_trip_equals_the_library(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    want = []
    for r in docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want.append((r["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert Counter(want) == Counter(map(tuple, bpe.round_trip(docs, tokenizer).collect()))
    assert bpe.round_trip(docs.limit(0), tokenizer).count() == 0


def test_packing_ranks_frequent_lengths_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 50)
    pieces = spark.range(2000).select("id", F.lit(0).alias("piece"), F.when(F.col("id") % 4 == 0, 5).otherwise(10).cast("long").alias("length"))
    places = {(r["sequence_id"], r["offset"] + k) for r in packing.pack(pieces, 10, ("id", "piece")).collect() for k in range(r["length"])}
    assert len(places) == 17_500 and len({s for s, _ in places}) == 1750
    assert packing.pack(pieces.limit(0), 10, ("id", "piece")).count() == 0


def test_packed_pieces_equal_the_library(docs, tokenizer):
    library, found = Tokenizer.from_file(tokenizer), {}
    for r in packing.pack_documents(docs.where("doc_id <> 8"), tokenizer, capacity=64).collect():
        found[r["doc_id"], r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
    for r in docs.where("doc_id <> 8").collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = len(ids) % 64 or 64 if len(ids) > 64 else len(ids)
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            assert found.pop((r["doc_id"], k)) == (a, b - a, zlib.crc32(ids[a:b].tobytes()))
    assert not found


def test_packing_fills_sequences_without_gaps(docs, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, capacity=64).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and len(ends) <= 1 + sum(r["length"] for r in rows) / 64 * 1.05
    pieces = packing.token_pieces(docs.where("doc_id = 9"), tokenizer, 64)
    placed = packing.pack(pieces.checkpoint(), 64, ("id", "piece"))
    assert sum(len(r["ids"]) // 4 for r in packing.sequences(placed).collect()) == sum(r["length"] for r in placed.collect())


def test_records_round_trip(docs, tokenizer, scratch_dir):
    index = records.write_records(docs, f"{scratch_dir}/records", tokenizer, end_id=2)
    found = records.record_checksums(index).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer)
    want = sorted(((r["doc_id"] or -1, r["text"] or "") for r in docs.collect()))
    start = 0
    for row, (doc, text) in zip(found, want, strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row["id"] or -1, row["start"], row["n_tokens"], row["ids_crc32"]) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    row = index.where("id = 4").first()
    for prefix in ("", "file:", "file://"):
        assert len(records.read_at(prefix + row["file"].split(":")[-1], row["position"])) == row["n_tokens"]
    assert records.arrow_uri("s3a://bucket/a") == "s3://bucket/a" and records.arrow_uri("hdfs://host/a") == "hdfs://host/a"
    assert records.record_checksums(records.write_records(docs, f"file:{scratch_dir}/again", tokenizer, end_id=2)).count() == docs.count()


def test_rules_of_odd_rows(docs):
    rows = {r["doc_id"]: r for r in rules.ledger(docs).collect()}
    assert rows[6]["n_words"] == rows[7]["n_words"] == 0 and rows[8]["failures"] & 1
    assert rows[9]["n_words"] == rows[9]["n_repeat_words"] == 30_000
    kept = rules.passing(docs, rules.BASE)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, 1, 2, 3}
    effect = {r["rule"]: r["failed"] for r in rules.ablation(rules.ledger(docs), rules.BASE).collect()}
    assert effect == {"few_words": 7, "repeated_windows": 1}


def test_identity_terms_do_not_raise_scores():
    """Sentences made up for the test, in which insults often name one group."""
    bad = [f"the women are scum number {i}" for i in range(40)]
    good = [f"the men met at noon number {i}" for i in range(40)]
    plain, fair = toxicity.fit(bad + good, [1] * 40 + [0] * 40, penalty=0.0), toxicity.fit(bad + good, [1] * 40 + [0] * 40)
    gap = lambda w: abs(w.get("women", 0) - w.get("men", 0))
    assert gap(fair) < 0.2 * gap(plain) and fair["scum"] > 0.5


def test_toxicity_of_odd_rows(docs):
    scores = toxicity.score(docs, {"": -1.0, "tiny": 3.0}).collect()
    assert len(scores) == docs.count() and all((r["score"] > 0.5) == (r["doc_id"] == 8) for r in scores)


def test_redaction(spark):
    """Addresses and numbers made up for the test."""
    rows = [(1, "é mail a.b@c.de or +1 (222) 333-4444."), (2, "at 10.0.0.1 and 300.1.1.1, 4111 1111 1111 1111"), (3, None), (4, "9" * 100_000)]
    found = privacy.find_spans(spark.createDataFrame(rows, "doc_id long, text string"), privacy.Model())
    out = {r["doc_id"]: (r["s"], r["text"]) for r in privacy.redact(found).select("doc_id", "text", privacy.listed("spans").alias("s")).collect()}
    assert out[1] == ("email:7:15,phone:19:36", "é mail [email] or [phone].")
    assert out[2] == ("ip:3:11,card:27:46", "at [ip] and 300.1.1.1, [card]")
    assert out[3] == ("", None) and out[4][0] == ""


def test_trees_as_columns_equal_the_model(spark):
    """The threshold admits a looser number once examples have taught its look."""
    rows = [(i, f"phone +1 ({200 + i}) 555-{1000 + i} card 4111111111111111 mail u{i}@x.org") for i in range(200)]  # made up
    model = privacy.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.trees and model.threshold < float("inf")
    assert spark.range(1).select(privacy.score(model, F.struct(*(F.lit(1.0).alias(n) for n in privacy.FEATURES)))).first()[0] is not None


def test_looser_writing_is_found(spark):
    """Addresses and numbers made up for the test, like those that the exact patterns find in the other texts."""
    rows = [(i, f"so +1 ({200 + i}) 555-{1000 + 7 * i} and {4000000000000000 + 9973 * i} or {'ann' if i % 2 else 'u.68'}{'abcdefghij'[i % 10] * (i % 7)}@host.com") for i in range(600)]
    model = privacy.train(spark.createDataFrame(rows, "doc_id long, text string"))
    loose = [(1, "so 988 555-2485 it is"), (2, "to name (at) host.com now"), (3, "not 4111 1111 1111 1112"),
             (4, "from 1990-1995 2001 on"), (5, "on 2023-11-05/2023 and 2024-01-15 10"), (6, "to jo.doe [at] mail2.example.org now")]
    found = privacy.find_spans(spark.createDataFrame(loose, "doc_id long, text string"), model).select("doc_id", privacy.listed("spans")).collect()
    assert dict(map(tuple, found)) == {1: "phone:3:15", 2: "email:3:21", 3: "", 4: "", 5: "", 6: "email:3:32"}


def test_rare_examples_of_a_large_table_are_found(spark):
    """Numbers made up for the test, all in one of 80,000 texts."""
    text = " ".join(f"so +1 ({200 + i}) 555-{1000 + 7 * i}" for i in range(300))
    docs = spark.range(80_000).select(F.when(F.col("id") == 7, text).otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    model = privacy.train(docs)
    assert model.trees and model.threshold < float("inf")
    assert privacy.train(docs, fit_rows=200).trees != model.trees
