"""The steps of the corpus pipeline on made-up texts whose ids are null or shared."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string"


def made_up(seed, n=60):
    """A text of invented words, unlike that of any other seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))


def left(spark, step, rows):
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA).repartition(3)
    return sorted(((r.doc_id, r.text) for r in step(spark, docs, "").collect()), key=str)


def test_only_equal_texts_go(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (None, "b"), (1, "c"), (1, "d"), (2, "C"), (None, "c"), (3, "e"), (3, "e")]
    got = left(spark, corpus_pipeline.drop_exact_copies, rows)
    assert sorted(t.lower() for _, t in got) == ["a", "b", "c", "d", "e"]
    assert (2, "C") in got and (1, "d") in got


def test_only_linked_texts_go(spark):
    texts = [made_up(k) for k in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (None, texts[5])]
    copies = [(9, texts[0] + " end"), (None, texts[1] + " end"), (3, texts[2] + " end")]
    got = left(spark, corpus_pipeline.drop_near_copies, rows + copies)
    assert sorted(t.removesuffix(" end") for _, t in got) == sorted(texts)
    assert copies[0] in got and copies[2] in got and rows[3] in got


def test_a_bad_text_goes_and_good_ones_of_its_id_stay(spark):
    clean = "the word of a text is here and it was seen by all of them, said the one who knows.\nSome more for this."
    good = [(None, " ".join(f"{w}{k}" if i % 3 else w for i, w in enumerate(clean.split())) + "\nend") for k in range(40)]
    junk = [(None, " ".join(f"w{k}x{i}###" for i in range(40))) for k in range(8)]
    assert left(spark, corpus_pipeline.keep_good_texts, good + junk) == sorted(good, key=str)


def test_the_mix_takes_as_many_words_with_shared_ids(spark):
    texts = [made_up(k, 10 + k) for k in range(30)]
    words = lambda rows: sum(len(t.split()) for _, t in rows)
    alone = left(spark, corpus_pipeline.mix_sources, list(enumerate(texts)))
    together = left(spark, corpus_pipeline.mix_sources, [((None, 5)[k % 2], t) for k, t in enumerate(texts)])
    assert words(together) == words(alone) > words(enumerate(texts))


def test_rows_with_one_name_are_merged_before_the_join(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 5)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        plan = stage(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftSemi") < plan.index("Aggregate")
