"""Explaining and routing High-risk rows: factors, coordinator notes, prompts, note writers.

Factors are the first two rules that fire in declared order, padded with two fillers;
they are rule-based reasons, not model attributions. Everything here is a Column
expression except ``generate_notes``, which calls a caller-supplied note writer from
Python workers in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.presets import (
    DEFAULT_FACTORS,
    DEFAULT_NOTE_TEMPLATE,
    NOTE_PROMPT_FIELDS,
    NOTE_PROMPT_INSTRUCTION,
    Factor,
    FactorList,
)


def _factor_fires(f: Factor) -> Column:
    c = F.col(f.column)
    if f.values:
        return F.coalesce(c.isin(list(f.values)), F.lit(False))
    return F.coalesce(c >= F.lit(f.threshold), F.lit(False))


def top_factors(factors: FactorList = DEFAULT_FACTORS, k: int = 2) -> Column:
    """The first ``k`` firing factor labels in declared order, padded with the fillers."""
    fired = F.array_compact(F.array(*[F.when(_factor_fires(f), F.lit(f.label)) for f in factors.factors]))
    padded = F.concat(fired, F.array(*[F.lit(x) for x in factors.fillers]))
    return F.slice(padded, 1, k)


def note(template: str, id_col: str, factors_col: str) -> Column:
    """Fill a three-slot note template with the id and the first two factors."""
    return F.format_string(
        template, F.col(id_col), F.col(factors_col).getItem(0), F.col(factors_col).getItem(1)
    )


def add_notes(
    df: DataFrame,
    factors: FactorList = DEFAULT_FACTORS,
    template: str = DEFAULT_NOTE_TEMPLATE,
    tier_col: str = "risk_tier",
    id_col: str = "patient_id",
    note_col: str = "intervention_note",
    keep_factors: bool = False,
) -> DataFrame:
    """Add factor_1, factor_2 and a note for High rows; other rows get an empty note."""
    out = df.withColumn("_factors", top_factors(factors))
    out = out.withColumn(
        note_col,
        F.when(F.col(tier_col) == F.lit("High"), note(template, id_col, "_factors")).otherwise(F.lit("")),
    )
    if keep_factors:
        out = out.withColumns(
            {"factor_1": F.col("_factors").getItem(0), "factor_2": F.col("_factors").getItem(1)}
        )
    return out.drop("_factors")


def _plain(col: str) -> Column:
    """Value as a prompt shows it: integers plainly, null as None."""
    return F.coalesce(F.col(col).cast("string"), F.lit("None"))


def prompt_fields(fields: tuple[str, ...] = NOTE_PROMPT_FIELDS) -> Column:
    return F.concat_ws("\n", *[F.concat(F.lit(f"{name}: "), _plain(name)) for name in fields])


def add_prompts(
    df: DataFrame, instruction: str = NOTE_PROMPT_INSTRUCTION, fields: tuple[str, ...] = NOTE_PROMPT_FIELDS
) -> DataFrame:
    """Add the constant instruction, the patient's field lines and the full prompt."""
    return (
        df.withColumn("instruction", F.lit(instruction))
        .withColumn("fields", prompt_fields(fields))
        .withColumn("prompt", F.concat(F.col("instruction"), F.lit("\n\n"), F.col("fields")))
    )


NoteWriter = Callable[[list[str], float], list[str]]


def generate_notes(
    df: DataFrame,
    writer_factory: Callable[[], NoteWriter],
    temperature: float = 0.2,
    key_col: str = "record_id",
    prompt_col: str = "prompt",
    max_concurrency: int | None = None,
) -> DataFrame:
    """Send each row's prompt to a note writer and keep the reply, stripped of white space.

    ``writer_factory`` is called once per task on the executor and returns a function
    mapping a list of prompts to a list of replies (so a chat client can batch calls).
    Filter to the rows that need a note first: Catalyst cannot push a filter below this
    Python step. ``max_concurrency``, if given, caps the parallel tasks, which bounds the
    request rate against the model endpoint. Replies are side effects, so callers should write
    the result once rather than recompute it.
    """

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = writer_factory()
        for batch in batches:
            replies = writer(batch[prompt_col].tolist(), temperature)
            yield pd.DataFrame(
                {key_col: batch[key_col], "intervention_note": [str(r).strip() for r in replies]}
            )

    schema = f"{key_col} bigint, intervention_note string"
    prompts = df.select(key_col, prompt_col)
    if max_concurrency is not None:
        prompts = prompts.repartition(max_concurrency, key_col)
    return prompts.mapInPandas(_run, schema)


def rule_based_writer_factory(
    factors: FactorList = DEFAULT_FACTORS, template: str = DEFAULT_NOTE_TEMPLATE
) -> Callable[[], NoteWriter]:
    """An offline note writer that needs no model endpoint.

    It reads the patient fields back out of each prompt and writes the fixed rule-based
    coordinator note, so a run without a configured chat model still produces notes. The
    returned factory closes over plain values only, so executors need nothing but pandas.
    """
    rules = [(f.column, f.label, f.threshold, tuple(f.values)) for f in factors.factors]
    fillers = list(factors.fillers)

    def factory() -> NoteWriter:
        def write(prompts: list[str], temperature: float) -> list[str]:
            out = []
            for p in prompts:
                values = {}
                for line in p.split("\n"):
                    name, sep, value = line.partition(": ")
                    if sep:
                        values[name] = value
                fired = []
                for column, label, threshold, allowed in rules:
                    raw = values.get(column)
                    if raw is None or raw == "None":
                        continue
                    if allowed:
                        if raw in allowed:
                            fired.append(label)
                    elif raw.lstrip("-").isdigit() and int(raw) >= int(threshold):
                        fired.append(label)
                chosen = (fired + fillers)[:2]
                out.append(template % (values.get("patient_id", "None"), chosen[0], chosen[1]))
            return out

        return write

    return factory
