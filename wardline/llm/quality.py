"""Keep or reject documents by weak supervision: rules vote, their reliability is estimated.

Each rule looks at one property of a text and calls it good, bad or abstains. How often a rule says
what about good and about bad documents is not known; expectation-maximisation finds it from how
the rules' votes go together, without labels. A document's probability of being good then weighs
every vote by what it has proved to be worth, so that one reliable objection can reject a text and
an unreliable one cannot. The estimation runs on the counts of each combination of votes, of which
there are at most three to the power of the number of rules.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.storage import checkpoint, new_run_dir, write_table

RUN = 5
STEPS = 15

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for on with by as it this from are was "
    "der die das und zu den mit von des ist ein im für auf "
    "le la les et en un une du pour que dans qui par sur "
    "el los las de y se del por con una al"
).split()

#: Rule: (the text is bad if, the text is good if); otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols = 0"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    "function_words": ("n_function_words < 0.07 * n_words and n_words >= 30", "n_function_words > 0.14 * n_words"),
    "word_length": ("(word_chars > 7 * n_words or word_chars < 3 * n_words) and n_words >= 30", "word_chars between 4 * n_words and 6 * n_words"),
    "vocabulary": ("n_distinct_words < 0.55 * n_words and n_words < 5000", "n_distinct_words > 0.65 * n_words"),
    "repeated_runs": ("n_repeat_words > 0.1 * n_words", "n_repeat_words = 0"),
    "repeated_lines": ("n_dup_lines > 0.2 * n_lines", "n_dup_lines = 0"),
}

#: Words in runs of RUN words that occur twice or more; only texts with a repeated run are sorted.
_REPEATED = f"""
case when size(runs) = size(array_distinct(runs)) then 0L else
transform(array(sort_array(transform(runs, (h, i) -> struct(h, i)))), s ->
    aggregate(
        sort_array(transform(
            filter(s, (x, j) -> (j > 0 and s[greatest(j - 1, 0)].h = x.h) or (j < size(s) - 1 and s[least(j + 1, size(s) - 1)].h = x.h)),
            x -> x.i)),
        struct(0L as n, 0L as last),
        (a, i) -> struct(a.n + {RUN} - greatest(a.last - i, 0L) as n, cast(i + {RUN} as bigint) as last),
        a -> a.n)
)[0] end"""


def text_measures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of words, characters, symbols, lines and repetitions in each whole text."""
    word_hash = ", ".join(f"words[i + {k}]" for k in range(RUN))
    body = F.coalesce(F.col("text"), F.lit(""))
    words = F.expr("split(btrim(text, ' \\t\\n\\u000B\\u000C\\r'), '[ \\\\t-\\\\r]+')")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .withColumn("text", body)
        .withColumn("words", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), words).otherwise(F.expr("cast(array() as array<string>)")))
        .withColumn("lines", lines)
        .withColumn("runs", F.expr(f"if(size(words) < {RUN}, array(), transform(sequence(0, size(words) - {RUN}), i -> xxhash64({word_hash})))"))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_REPEATED).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.size(F.filter("words", lambda w: w.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
        )
    )


def _vote(bad: str, good: str) -> Column:
    return F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end")


def _log_odds(model: list[float]) -> Column:
    """Log odds that a document with these votes is good.

    ``model`` has the log odds before any vote, then what each rule's votes -1, 0 and 1 add.
    """
    known = F.from_json(F.lit(json.dumps(model)), "array<double>")
    return sum((F.get(known, 3 * k + 2 + F.col(rule)) for k, rule in enumerate(RULES)), F.get(known, F.lit(0)))


def estimate(votes: DataFrame) -> list[float]:
    """The model for ``_log_odds``, from a table with a column of votes for each rule.

    The first guess takes a text with two or more objections as bad.
    """
    patterns = checkpoint(votes.groupBy(*RULES).count())
    objections = sum((F.when(F.col(rule) < 0, 1).otherwise(0) for rule in RULES), F.lit(0))
    p_good = F.when(objections >= 2, 0.05).otherwise(0.95)
    votes_cast = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.col(r).alias("vote")) for k, r in enumerate(RULES)]))
    for _ in range(STEPS):
        share = patterns.select(F.col("count").alias("n"), (F.col("count") * p_good).alias("good"), votes_cast.alias("cast"))
        sums = share.groupBy("cast.rule", "cast.vote").agg(F.sum("n"), F.sum("good")).collect()  # three for each rule
        found = {(rule, vote): (n, good) for rule, vote, n, good in sums}
        n, good = (sum(x[k] for (rule, _), x in found.items() if rule == 0) for k in (0, 1))
        bad = n - good
        model = [math.log((good + 1) / (bad + 1))]
        for case in ((k, vote) for k in range(len(RULES)) for vote in (-1, 0, 1)):
            a, g = found.get(case, (0, 0.0))
            model.append(math.log((g + 0.1) / (good + 0.3)) - math.log((max(a - g, 0.0) + 0.1) / (bad + 0.3)))
        p_good = 1 / (1 + F.exp(-_log_odds(model)))
    return model


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Each document's measures, votes, ``base_failed``, ``p_good`` and ``kept``.

    Texts of fewer than ten words, or with over a fifth of their words in repeated runs, fail
    outright; null and empty texts are among them. Rows with equal keys are judged one by one.
    Other columns are left out. An empty table gives an empty result.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    votes = {rule: _vote(*sides) for rule, sides in RULES.items()}
    measures = text_measures(documents, key, text).withColumns({"base_failed": failed, **votes})
    judged = write_table(measures, new_run_dir(documents.sparkSession, "quality"))
    model = estimate(judged.where("not base_failed"))
    return (
        judged
        .withColumn("p_good", 1 / (1 + F.exp(-_log_odds(model))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))
        .withColumnRenamed("key", key)
    )
