"""Corpus operators against brute force, exact round trips and small odd tables."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from audiscope.llm import exact_dedup, language, mixing, segmentation, sharding, simhash, text_quality, token_counts, token_files, toxicity
from audiscope.llm.fuzzy_lexicon import FuzzyLexicon
from audiscope.llm.range_coder import decode, encode
from audiscope.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, _part int"
# Texts made up for these tests: null, empty, blank, repeated, very long, and close to one another.
LONG = " ".join(f"word{i}" for i in range(3000))
TEXTS = [None, "", " \n ", "one", "The  cat\tsat", "The cat sat", LONG, LONG + " end", "日本 <|endoftext|> é 🙂 12", "a b a b a b a b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else "hot", "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.assign_shards(docs.union(docs), n_shards=3).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(3)]
    assert sum(map(len, sizes)) == 2 * len(TEXTS) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert sharding.assign_shards(empty).count() == 0


def test_exact_groups_equal_brute_force(docs, empty):
    def plain(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(plain(text), []).append(i)
    for r in exact_dedup.group_copies(docs).collect():
        text = plain(TEXTS[r.doc_id])
        assert (r.keep_id, r.group_size) == (groups[text][0], len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.group_copies(empty).count() == 0


def test_links_equal_brute_force(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(40)}
    values = np.array(sorted(values), np.uint64)
    component = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    while True:
        following = np.array([component[row].min() for row in near])
        if (following == component).all():
            break
        component = following
    frame = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "fingerprint bigint, name bigint")
    found = {r.node: r.component for r in simhash.connected_components(simhash.link_fingerprints(frame)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == component.tolist()


@pytest.mark.parametrize("n", [10, 10**6, 10**11])
def test_thresholds_leave_no_pair_out(n):
    groups = [list(range(i, 64, 3)) for i in range(3)]
    _, thresholds = simhash.allot_thresholds(n, np.full(64, 0.5), groups, 3)
    assert sum(t + 1 for t in thresholds) == 4


def test_near_duplicates_of_odd_rows(docs, empty):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[5] == 4 and found[7] == 6 and found[3] == 3
    assert simhash.near_duplicates(empty).count() == 0


def test_mix_stays_within_one_block_of_its_weights(spark, docs, empty):
    parts = mixing.frame_parts({"a": 0.61, "b": 0.29, None: 0.1})
    counts = dict.fromkeys(parts, 0)
    for slot, (source, _, release, deadline, at) in enumerate(mixing.frame_schedule(parts)):
        assert at == slot and release <= slot < deadline
        counts[source] += 1
        assert all(abs(counts[s] - (slot + 1) * parts[s] / sum(parts.values())) < 1 for s in parts)
    assert mixing.mix_sources(docs).count() == len(TEXTS)
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).count() == 0 and mixed.count() == len(TEXTS)
    assert mixing.mix_sources(empty).count() == 0
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_sources(docs, {"hot": 1.0})


def test_samples_keep_the_order_of_the_mix(spark, docs):
    made = docs.unionByName(spark.range(100, 400).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text", "'en' AS lang", "if(id % 5 = 0, 'rare', 'hot') AS source",
        "'x' AS shard", "0 AS _part"))
    wanted = {r.doc_id: r.slot * mixing.BLOCK_ROWS + r.offset for r in mixing.mix_sources(made).collect()}
    path = tempfile.mkdtemp(prefix="mixed-") + "/documents"
    # Files of uneven size, which Spark reads largest first.
    corpus_pipeline.mix_sources(spark, made, "").write.option("maxRecordsPerFile", 70).parquet(path)
    rows = corpus_pipeline.segment_texts(spark, spark.read.parquet(path), "").collect()
    assert {r.doc_id: r.position for r in rows} == wanted
    assert [r.position for r in rows] == sorted(r.position for r in rows)


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file(token_counts.TOKENIZER)
    library, counter = Tokenizer.from_file(path), token_counts.BytePairCounter(path)
    draw = random.Random(1)
    units = ["a", "b", " ", "  ", "\n", "'s", "é", "日本", "22", "!", "<|endoftext|>", "aaaa", " ", "\x1c"]
    texts = ["".join(draw.choices(units, k=draw.randint(0, 14))) for _ in range(3000)]
    assert counter.count_batch(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counts[0] == counts[1] == 0 and counts[3] == 1 and token_counts.count_tokens(empty, path).count() == 0


def test_range_coder_round_trips_and_finds_damage():
    draw = np.random.default_rng(0)
    for n in (0, 1, 2047, 2048, 2049, 9000):
        for ids in (draw.integers(0, 49408, n), np.zeros(n, int), np.tile(draw.integers(0, 49408, 7), n // 7 + 1)[:n]):
            assert (decode(encode(ids, 49408), n, 49408) == ids).all()
    block = bytearray(encode(np.arange(50), 100)[0])
    block[-1] ^= 1  # damaged on purpose
    with pytest.raises(ValueError, match="damaged"):
        decode([bytes(block)], 50, 100)


def test_token_files_hold_the_library_ids(spark, docs):
    from tokenizers import Tokenizer

    path, out = tokenizer_file(token_files.TOKENIZER), tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(docs, out, path)
    start = 0
    for r, text in zip(token_files.read_token_files(spark, out).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_samples_are_distinct_restore_the_text_and_follow_the_model(docs, empty):
    path = tokenizer_file(segmentation.TOKENIZER)
    rows = segmentation.sample_segmentations(docs, path, k=3).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) and all(r.restored for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert segmentation.sample_segmentations(empty, path).count() == 0
    lattice = segmentation.PieceLattice(path)
    lattice.compile(["▁an", "▁of"])
    every = lattice.sample(["▁an", "▁of"], 100, np.random.default_rng(1))
    chances = {tuple(s.ids): np.exp(s.log_prob) for s in every}
    assert abs(sum(chances.values()) - 1) < 1e-9
    firsts = [tuple(lattice.sample(["▁an", "▁of"], 1, np.random.default_rng(i))[0].ids) for i in range(4000)]
    assert all(abs(firsts.count(ids) / 4000 - p) < 0.04 for ids, p in chances.items())


def test_pieces_are_looked_up_only_where_one_begins(monkeypatch):
    lattice = segmentation.PieceLattice(tokenizer_file(segmentation.TOKENIZER))
    looked_up, rank = [], lattice.table.rank
    monkeypatch.setattr(lattice.table, "rank", lambda keys: looked_up.append(len(keys)) or rank(keys))
    word = "qx" * 50
    lattice.compile([word])
    assert len(word) <= sum(looked_up) < 3 * len(word)


def test_repeated_words_equal_brute_force(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcd", k=draw.randint(0, 30))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in text_quality.measure_texts(frame).collect():
        words = texts[r.doc_id].split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))


def test_decision_list_separates_made_up_junk(spark, docs):
    draw = random.Random(4)
    rows = [(i, " ".join(f"w{draw.randint(0, 999)}{'%%' if i % 5 == 0 else ''}" for _ in range(60)), int(i % 5 > 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    judged = text_quality.judge_documents(frame.drop("quality"), frame.select("doc_id", "quality"))
    assert all(r.kept == (r.doc_id % 5 > 0) for r in judged.collect())
    unlabelled = text_quality.judge_documents(docs, frame.select("doc_id", "quality").limit(0))
    assert {r.doc_id for r in unlabelled.where("kept").collect()} == {6, 7}


def test_fuzzy_lexicon_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms, draw = ["abcab", "bbacc", "cab", "aaccb"], random.Random(5)
    lexicon = FuzzyLexicon(terms)
    for _ in range(3000):
        word = "".join(draw.choices("abcx", k=draw.randint(1, 7)))
        near = [distance(word, t) for t in terms if distance(word, t) <= (len(t) >= 5)]
        assert (lexicon.match(word) or (None, None))[1] == (min(near) if near else None)
    assert FuzzyLexicon(["abcd*"]).match("abcdxyz") == ("abcd*", 0)
    stems = FuzzyLexicon(["abcab*", "bbaccb*", "cab*"])
    for _ in range(3000):
        word = "".join(draw.choices("abcx", k=draw.randint(1, 9)))
        near = [d for t in ("abcab", "bbaccb", "cab")
                if (d := min(distance(word[:n], t) for n in range(len(word) + 1))) <= (len(t) >= 5)]
        assert (stems.match(word) or (None, None))[1] == (min(near) if near else None)
    assert FuzzyLexicon(["stupi*"]).match("stuupidity") == ("stupi*", 1)


def test_toxicity_tells_abuse_from_quotation(spark, docs, empty):
    # "grumbold" is a made-up insult.
    rows = [(i, f"you w{i} are a {'grumbold' if i % 3 == 0 else 'friend'} w{i + 1}", int(i % 3 == 0)) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    said, misspelled, quoted, clean = model.scores(
        ["a grumbold here", "a grumbolt here", 'he said "you grumbold" once', "a friend"])
    assert said > 0.7 and misspelled > 0.7 and quoted < 0.7 and clean < 0.1
    assert toxicity.drop_toxic(docs, frame.select("doc_id", "toxic").limit(0)).count() == len(TEXTS)
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_weak_signs_add_up(spark):
    # Made-up words: each stands in 30 toxic and 10 clean documents, but in clean ones always alone.
    signs = ["grumbold", "snorvel", "plimwit"]
    rows = [(i, f"w{i} {' '.join(signs)}", 1) for i in range(30)]
    rows += [(i, f"w{i} {signs[i % 3]}", 0) for i in range(30, 60)]
    rows += [(i, f"w{i} friend", 0) for i in range(60, 150)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    one, repeated, several = model.scores(["a grumbold", "grumbold grumbold grumbold", "grumbold, snorvel and plimwit"])
    assert one == repeated < 0.7 < 0.9 < several


def test_every_telling_word_enters_the_lexicon(spark):
    # Made-up insults that always stand together: each is enough on its own.
    insults = ["grumbold", "snorvel", "plimwit", "drazzock", "fuddern"]
    rows = [(i, f"w{i} {' '.join(insults) if i % 3 == 0 else 'friend'}", int(i % 3 == 0)) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert sorted(model.terms) == sorted(insults)
    assert min(model.scores(insults)) > 0.7


def test_stems_leave_out_what_other_terms_match():
    counts = {"grumbold": (9, 0), "grumb*": (9, 0), "snor*": (8, 0), "snorvel": (4, 0), "snorrig": (4, 0),
              "plim*": (12, 0), "plimwit": (8, 0), "plimmer": (4, 0)}
    assert sorted(toxicity.choose_terms(counts)) == ["grumbold", "plim*", "snor*"]


def test_insults_joined_to_signs_or_words_are_found():
    # "grumbold" and "snorvel" are made-up insults.
    model = toxicity.ToxicityModel(["grumbold", "snorvel"], {("grumbold", 0): 0.9, ("snorvel", 0): 0.9})
    for text in ("grumbold###", "$$Grumbold%%", "l'grumbold", "grumbold/friend", "x_grumbold2", "«grumbold»"):
        assert [hit[:2] for hit in next(model.hits([text]))] == [("grumbold", 0)], text
    assert [hit[0] for hit in next(model.hits(["grumbold&snorvel"]))] == ["grumbold", "snorvel"]


def test_languages_of_held_out_and_odd_texts(spark, docs, sf001):
    scored = language.document_languages(spark, sf001).join(language.read_documents(spark, sf001), "doc_id").where("held_out")
    assert scored.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, model).collect()} == {"und"}
