"""Allow and block urls by rules on host and path, looked up in a cascade of Bloom filters.

A url has a candidate key for every domain it lies in and every prefix of its path as long as some
rule's path. The first filter of the cascade holds the rules' keys. Among all candidate keys of the
corpus, those that it wrongly reports go into the second filter; listed keys that the second one
reports go into the third, and so on until a level reports nothing wrong. For the corpus's keys the
cascade is then exact: a key is listed if the first filter that does not know it has an even number.
Looking up a url needs no join, only filters whose size follows the number of rules.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.storage import new_run_dir, write_table

BITS_PER_KEY = 10
HASHES = 4
LEAST_BITS = 1 << 20  # few rules get a filter that is nearly always right, so that later levels stay small
MOST_BITS = 1 << 24  # longer lists are split over several filters by hash


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(size)) for k in range(HASHES)]


Filter = tuple[int, int, list[str]]  # level, size in bits, and for each part its 64-bit words as JSON


def _part(key: Column, level: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit("part")), F.lit(parts)).cast("int")


def _known(filter_: Filter, key: Column) -> Column:
    """Whether one level reports a key."""
    level, size, parts = filter_
    answer = F.lit(False)
    for number, words in enumerate(parts):
        data = F.from_json(F.lit(words), "array<bigint>")
        found = F.lit(True)
        for bit in _bits(key, level, size):
            found = found & (F.getbit(F.get(data, F.floor(bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)
        answer = found if len(parts) == 1 else F.when(_part(key, level, len(parts)) == number, found).otherwise(answer)
    return answer


def _filter(keys: DataFrame, level: int, n: int) -> Filter:
    parts = math.ceil(n * BITS_PER_KEY / MOST_BITS)
    size = min(MOST_BITS, max(LEAST_BITS, 64 * math.ceil(n * BITS_PER_KEY / parts / 64)))
    bits = keys.select(_part(F.col("key"), level, parts).alias("part"), F.explode(F.array(*_bits(F.col("key"), level, size))).alias("bit"))
    words = bits.groupBy("part", F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(pmod(bit, 64) as int)))").alias("value")
    )
    found = []
    for part in range(parts):
        data = [0] * (size // 64)
        for _, word, value in words.where(F.col("part") == part).collect():  # at most MOST_BITS / 64 rows
            data[word] = value
        found.append(json.dumps(data))
    return level, size, found


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell the listed keys from all others in ``universe`` (both: distinct ``key``)."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    cascade = []
    while n := inside.count():
        cascade.append(_filter(inside, len(cascade), n))
        inside, outside = outside.where(_known(cascade[-1], F.col("key"))), inside
    return cascade


def is_listed(cascade: list[Filter], key: Column) -> Column:
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(~_known(cascade[level], key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A to Z lower-cased, and path; both empty for null and where there is no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Host, path, deciding rule and verdict of each url.

    ``rules``: (verdict, host, path). A rule fits its host and all subdomains if the url's path
    starts with the rule's path; the longest fitting rule decides, counting host and path. Where no
    rule fits, the rule is null and ``default`` is the verdict. Rows with equal keys are judged one
    by one; other columns are left out; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    lengths = ", ".join(str(n) for n in sorted({len(p) for _, _, p in rules})) or "0"
    candidates = F.expr(f"""
        array_sort(flatten(transform(
            if(host = '', array(), sequence(1, size(split(host, '[.]')))),
            n -> transform(filter(array({lengths}), m -> m <= char_length(path)),
                           m -> concat(substring_index(host, '.', -n), substring(path, 1, m))))),
            (a, b) -> if(char_length(a) = char_length(b), if(a < b, -1, if(a > b, 1, 0)), char_length(b) - char_length(a)))""")
    rows = rows.withColumn("candidates", candidates)
    listed = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps([h + p for _, h, p in rules])), "array<string>")).alias("key"))
    universe = write_table(rows.select(F.explode("candidates").alias("key")).distinct(), new_run_dir(spark, "url_keys"))
    cascade = build_cascade(listed.distinct(), universe)
    verdicts = F.from_json(F.lit(json.dumps({h + p: v for v, h, p in rules})), "map<string,string>")
    rule = F.get(F.filter("candidates", lambda k: is_listed(cascade, k)), F.lit(0))
    return (
        rows.withColumn("rule", rule)
        .select(F.col("key").alias(key), "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, "rule"), F.lit(default)).alias("verdict"))
    )
