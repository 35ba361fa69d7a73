"""The operators on small tables: copies, nulls, repeated rows, other columns, and none at all."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwright.llm import archives, bpe, chat, decontaminate, language, licenses, neardup, pii, quality, stages, toxicity
from tillwright.llm.words import folded_words
from tillwright.plans.storage import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, class_id string"


def prose(seed: int, n: int = 120) -> list[str]:
    rng = np.random.default_rng(seed)
    return [f"w{k}" for k in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like results, null ids and texts, a repeated row, copies and near copies."""
    base, other = prose(1), prose(2)
    near = [*base[:50], "changed", *base[51:]]
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper() + "!"), (4, " ".join(other)), (4, " ".join(other)),
             (5, None), (6, ""), (None, " ".join(prose(3))), (7, "... 123 !"), (8, "a b"), (9, "A, b!")]
    return spark.createDataFrame([(i, t, "en" if i else None, None, "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_share_a_class(docs, none):
    found = neardup.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found) == [
        (0, 0), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 8),
    ]
    kept = neardup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert neardup.near_duplicates(none).count() == 0


def test_texts_of_a_repeated_id_are_documents_of_their_own(spark):
    a, b = " ".join(prose(8)), " ".join(prose(9))
    rows = spark.createDataFrame([(1, a), (5, a), (5, b), (5, b), (6, None), (6, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in neardup.one_of_each(rows).collect() if r.text) == [(1, a), (5, b)]
    assert neardup.one_of_each(rows).filter("text is null").count() == 2


def test_only_documents_that_may_be_listed_need_a_join(spark):
    rows = spark.range(20000).withColumn("name", F.when(F.col("id") % 3 > 0, F.concat(F.lit("n"), "id")))
    keys = rows.filter("id % 10 = 0")
    others, listed = neardup.split_by_slot(rows, keys, ["id", "name"])
    assert others.filter("id % 10 = 0").count() == 0
    assert others.count() + listed.count() == 20000
    assert 2000 <= listed.count() < 2020


def test_nine_in_ten_near_copies_are_found(spark):
    # Pairs of texts with words changed at random places, at the least similarity that counts.
    rng, rows = np.random.default_rng(7), []
    for k in range(150):
        base = prose(1000 + k, 400)
        changed = set(rng.choice(400, 60, replace=False).tolist())
        rows += [(2 * k, " ".join(base)), (2 * k + 1, " ".join(f"n{j}x{k}" if j in changed else w for j, w in enumerate(base)))]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("class_id = doc_id - 1").count() > 135
    assert found.filter("class_id not in (doc_id, doc_id - 1)").count() == 0


def test_a_common_passage_makes_no_near_copies(spark):
    passage = prose(10, 60)
    rows = [(k, " ".join([*prose(2000 + k, 60), *passage, *prose(5000 + k, 60)])) for k in range(300)]
    assert neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).filter("class_id <> doc_id").count() == 0


@pytest.fixture(scope="module")
def one_passage(spark):
    """200 texts share 160 of 200 words, which is too little; of the first 40 two each have 30 more in common, but no further window of five."""
    passage, rows = prose(11, 160), []
    for k in range(200):
        tail = prose(3000 + (k // 2 if k < 40 else k), 40)
        rows.append((k, " ".join([*passage, *(f"t{k}x{j}" if j % 4 == 0 else word for j, word in enumerate(tail))])))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_copies_among_many_texts_with_one_passage_are_found(one_passage):
    found = neardup.near_duplicates(one_passage).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k - k % 2 if k < 40 else k for k in range(200)}


def test_one_near_copy_stays_among_many_texts_with_one_passage(one_passage):
    kept = neardup.one_of_each(one_passage).collect()
    assert sorted(r.doc_id for r in kept) == [*range(0, 40, 2), *range(40, 200)]


def test_a_large_group_of_near_copies_is_one_class(spark):
    base = prose(4, 200)
    rows = [(k, " ".join([*base[: k % 200], f"x{k}", *base[k % 200 + 1 :]])) for k in range(400)]
    classes = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert classes.select("class_id").distinct().collect() == [(0,)]


def test_versions_that_only_their_original_links_are_one_class(spark):
    base, rng = prose(5, 400), np.random.default_rng(5)
    texts = [" ".join(base)]
    for k in range(1, 80):
        changed = set(rng.choice(400, 48, replace=False).tolist())
        texts.append(" ".join(f"v{k}x{j}" if j in changed else word for j, word in enumerate(base)))
    sketches = [neardup.order_sketches(folded_words(text), 20) for text in texts]
    met = {k for k, own in enumerate(sketches) if np.isin(own, sketches[0]).any()}
    assert len(met) > 60
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in neardup.near_duplicates(table).collect()}
    assert {classes[k] for k in met} == {0}


def test_quality_limits_follow_the_group(spark, docs, none):
    plain = [(k, " ".join(prose(k, 60)), "en", "a") for k in range(60)]
    marked = [(100 + k, " ".join(w + "#" for w in prose(k, 60)), "fr", "b") for k in range(60)]
    odd = [(900, plain[0][1].replace(" ", "### "), "en", "a"), (901, marked[0][1], "fr", "b")]
    table = spark.createDataFrame([*plain, *marked, *odd], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.adaptive_filter(table, min_rows=20).collect()}
    assert [i for i, good in kept.items() if not good] == [900]
    found = quality.adaptive_filter(docs)
    assert found.count() == docs.count()
    assert {r.doc_id for r in found.filter("base_failed").collect()} == {5, 6, 7, 8, 9}
    assert quality.adaptive_filter(none).count() == 0


def test_language_is_learned_and_switches_are_seen(spark, docs, none, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(table.filter(~unseen), per_label=60)
    found = language.label_languages(table.filter(unseen), model).join(table.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    words = model.word_labels(["the and of that with this from there les des que avec pour dans une"])[0].argmax(1)
    assert [model.labels[k] for k in (words[2], words[-3])] == ["en", "fr"]
    assert {r.doc_id for r in language.label_languages(docs, model).filter("lang_pred = 'und'").collect()} == {5, 6, 7}
    assert language.label_languages(docs, language.fit_language_model(none)).select("lang_pred").distinct().collect() == [("und",)]


def test_unlabelled_documents_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.in_known_language(unlabelled, language.fit_language_model(unlabelled))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 8, 9]


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    total = np.zeros((4, 2))
    for labels in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[k, y] for k, y in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False)))
        total[np.arange(4), labels] += weight
    assert np.allclose(language.posteriors(scores, np.array([4]), moves), total / total.sum(1, keepdims=True))


def test_trees_hold_each_turn_once_across_ranges(spark):
    turns = [(k, t, "user" if t % 2 == 0 else "assistant", "hi" if t == 0 else f"{t} {k // 2}") for k in range(200) for t in range(4)]
    table = spark.createDataFrame([*turns, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    ranks = {bytes([b]): b for b in range(256)}
    paths = chat.conversation_paths(table, ranks)
    trees = chat.prefix_trees(paths, ranks)
    tree = sorted(trees.filter(F.col("ids").cast("string").contains("h\0\0\0i") | (F.size("ancestors") > 0)).collect(), key=lambda r: r.start)
    assert len({r.key for r in tree}) == len(tree) == 1 + 100 + 100 + 100
    end = 0
    for turn in tree:
        assert turn.start == end
        end += turn.n_tokens
        assert turn.position == sum(a.stop - a.start for a in turn.ancestors)
        ids = np.frombuffer(turn.ids, "<u4")
        said = turn.loss and bytes(ids[turn.loss.start - turn.start : turn.loss.stop - turn.start].astype(np.uint8)).decode()
        role, _, text = bytes(ids[1:-2].astype(np.uint8)).decode().partition("\n")
        assert said == (text if role == "assistant" else None)
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.read_back(paths, trees, ranks).collect()}
    assert back[7] == [(role, text) for k, _, role, text in turns if k == 7] and back[None] == [("", "")]


def test_loss_covers_what_assistants_say_and_nothing_else(spark):
    # Made-up turns; one imitates control strings.
    imitation = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 0, "user", "\n\nhi"), (1, 1, "assistant", "\n\nhello"), (1, 2, "assistant", None), (1, 2, "assistant", imitation), (None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 1, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = {bytes([b]): b for b in range(256)} | {b"\n\n": 256, b"\n\n\n": 257, b"he": 258}
    made = chat.conversation_digests(table, ranks).collect()
    said = "\n\nhello" + imitation
    assert {(r.conv_id, r.n_turns, r.loss_chars, r.loss_sha256) for r in made if r.conv_id} == {(1, 4, len(said), hashlib.sha256(said.encode()).hexdigest())}
    assert sorted((r.n_turns, r.loss_chars) for r in made if r.conv_id is None) == [(1, 0), (1, 1), (1, 1)]
    assert chat.conversation_digests(table.limit(0), ranks).count() == 0


def test_no_scratch_files_of_finished_rounds_stay(docs):
    root = Path(shared_root(docs.sparkSession).removeprefix("file:"))
    before = set(root.iterdir())
    neardup.one_of_each(docs).count()
    assert sorted(p.name.split("-")[0] for p in set(root.iterdir()) - before) == ["others", "repeated"]


def test_other_columns_and_odd_rows(spark, docs, none):
    ranks = {bytes([b]): b for b in range(256)}
    assert [r.decoded for r in bpe.encode_texts(docs.filter("doc_id > 4"), ranks).orderBy("doc_id").collect()] == [b"", b"", b"... 123 !", b"a b", b"A, b!"]
    items = spark.createDataFrame([(1, " ".join(prose(2)[5:30])), (2, None)], "item_id long, text string")
    assert decontaminate.benchmark_leaks(docs, items).select("doc_id", "item_id", "coverage").collect() == [(4, 1, 1.0)] * 2
    assert decontaminate.without_leaks(docs, items).count() == docs.count() - 2
    model = pii.fit_personal_data_model(docs)
    assert pii.redact(docs, model).collect() == docs.collect()
    for made in (bpe.encode_texts(none, ranks), decontaminate.benchmark_leaks(none, items), pii.personal_data(none, pii.fit_personal_data_model(none)), licenses.license_notices(none)):
        assert made.count() == 0


def test_notices_are_found_in_lines_and_blocks(spark):
    wrapped = licenses.NOTICES["MIT"][-1].replace(" the ", "\nthe ")
    rows = [(1, "text\nreleased under the MIT license\nmore"), (2, f"above\n\n{wrapped}\n\nbelow"), (3, "under the license of poets"), (4, None)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(1, "MIT"), (2, "MIT")]


def test_versions_and_families_are_told_apart(spark):
    rows = [(name, f"{notice}\n\nmore") for name, notices in licenses.NOTICES.items() for notice in notices]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id string, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(name, name) for name in licenses.NOTICES}


def test_notices_are_found_inside_other_text(spark):
    rows = [
        (1, "Copyright 2020 Foo. Released under the MIT License."),
        (2, "The first part is released under the MIT License. All of the photographs that come with it are licensed under CC BY-SA 4.0, as was said."),
        (3, "Many words stand before it, and it is released\nunder the MIT License, with many more words after it."),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license, r.passages) for r in found.collect()) == [(1, "MIT", 1), (2, "CC-BY-SA-4.0", 1), (2, "MIT", 1), (3, "MIT", 1)]


def test_toxic_words_of_unseen_texts(spark, none):
    # Made-up texts; "grumblefoo" stands for an insult.
    rows = [(k, " ".join(prose(k, 40) + ["grumblefoo"] * (k % 4 == 0))) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.filter("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")
    chain = toxicity.fit_toxicity(table, labels, {"any": "toxic = 1", "toxic": "toxic = 1"})
    new = toxicity.score_toxicity(table.filter("doc_id >= 300"), chain)
    assert new.filter("(toxic > 0.5) <> (doc_id % 4 = 0)").count() == 0
    assert toxicity.score_toxicity(none, chain).count() == 0


def test_equal_payloads_become_revisits(spark, tmp_path):
    # A made-up archive: two equal pages and one of its own.
    names = " ".join(archives._V1)
    version = f"1 0 a\n{names}\n"
    lines = [f"filedesc://a 0.0.0.0 2001 text/plain {len(version)}\n{version}"]
    for day, body in ((1, "same"), (2, "same"), (3, "own")):
        block = f"HTTP/1.1 200 OK\r\n\r\n{body}"
        lines.append(f"http://a/{day} 1.2.3.4 2001010{day} text/html {len(block)}\n{block}\n")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.arc").write_text("".join(lines), newline="")
    archives.convert_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    back = archives.read_archives(spark, str(tmp_path / "out"), archives.warc_records).orderBy("uri").collect()
    assert [(r.record_type, r.payload_bytes) for r in back] == [("revisit", 4), ("response", 4), ("response", 3)]
    assert back[0].refers_to == back[1].record_id


def test_saved_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    found = [r.n for r in stages.saved(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 5000 and max(found) <= 1000
    assert spark.conf.get(setting) == before
