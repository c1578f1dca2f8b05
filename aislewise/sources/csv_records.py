"""Assemble CSV lines into records, allowing for line breaks inside quoted fields.

Spark's ``multiLine`` option reads each file in a single task, because a line on its own does not show whether it is
inside a quoted field. Here each chunk of lines (the ``stretch`` column) is evaluated for both initial quote states. One
summary row per chunk then propagates the actual state through the file, so a file of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.csv_fields import closes_its_quotes
from aislewise.sources.storage import materialize

# An unbalanced quote can merge the rest of a file into one record. Records over this length are left as fragments.
MAX_RECORD_CHARS = 16 << 20

# 0 = outside a quoted field, 1 = inside a quoted field.
_QUOTE_STATES = (0, 1)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble ``(part, stretch, line_id, line_text)`` rows into materialized records, keyed by their first line.

    ``part`` identifies a file. Its lines have no line feeds and are ordered by ``stretch`` (a bounded chunk of lines),
    then by ``line_id``. A record ends at the first line break outside a quoted field or at end of file, and a trailing
    carriage return is stripped. The added ``is_whole`` is false for continuation fragments of an oversized record.
    """
    line = F.col("line_text")
    transitions = {
        f"after{state}": (~closes_its_quotes(F.concat(F.lit('"' * state), line))).cast(
            "int"
        )
        for state in _QUOTE_STATES
    }
    chunk_window = "partition by part, stretch order by line_id"
    line_states = _with_preceding_states(
        lines.withColumns(transitions), chunk_window
    ).selectExpr(
        *lines.columns,
        *[
            f"if(before{state} = 0, after0, after1) as after{state}"
            for state in _QUOTE_STATES
        ],
        *[
            f"max(if(before{state} = 0, line_id, null)) over ({chunk_window}) as start{state}"
            for state in _QUOTE_STATES
        ],
    )
    fragments = materialize(
        line_states.join(
            _resolve_chunk_states(line_states).hint("shuffle_hash"), ["part", "stretch"]
        )
        .groupBy(
            "part",
            "stretch",
            "continued",
            "is_too_long",
            F.expr("if(entered = 0, start0, start1) as start"),
        )
        .agg(
            F.expr("min(line_id) as line_id"),
            F.expr(
                "listagg(line_text, chr(10)) within group (order by line_id) as line_text"
            ),
            F.expr("max_by(if(entered = 0, after0, after1), line_id) = 0 as is_closed"),
        )
    )
    is_standalone = "if(start is null, is_too_long, is_closed)"
    cross_chunk = (
        fragments.filter(f"not {is_standalone}")
        .groupBy(
            "part",
            F.expr("if(start is null, continued, struct(stretch, line_id)) as first"),
        )
        .agg(
            F.expr(
                "listagg(line_text, chr(10)) within group (order by stretch) as line_text"
            )
        )
        .selectExpr("part", "first.*", "line_text", "true as is_whole")
    )
    standalone = fragments.filter(is_standalone).selectExpr(
        "part", "stretch", "line_id", "line_text", "start is not null"
    )
    return (
        materialize(cross_chunk)
        .union(standalone)
        .withColumn("line_text", F.regexp_replace(line, r"\r\z", ""))
    )


def _resolve_chunk_states(line_states: DataFrame) -> DataFrame:
    """Return each chunk's initial quote state (``entered``) and the first line of the record ``continued`` in it."""
    chunk_summaries = line_states.groupBy("part", "stretch").agg(
        *[
            F.expr(f"max_by(after{state}, line_id) as after{state}")
            for state in _QUOTE_STATES
        ],
        F.expr("array(max(start0), max(start1)) as last_starts"),
        F.array(
            *[
                F.expr(f"sum(if(start{state} is null, length(line_text) + 1, 0))")
                for state in _QUOTE_STATES
            ]
        ).alias("leads"),
    )
    file_window = "partition by part order by stretch"
    last_start = "if(last_starts[before0] is null, null, struct(stretch, last_starts[before0] as line_id))"
    chunk_states = _with_preceding_states(chunk_summaries, file_window).selectExpr(
        "*",
        f"last({last_start}, true) {_over_preceding_rows(file_window)} as continued",
    )
    too_long = (
        f"sum(leads[before0]) over (partition by part, continued) > {MAX_RECORD_CHARS}"
    )
    return chunk_states.selectExpr(
        "part",
        "stretch",
        "before0 as entered",
        "continued",
        f"{too_long} as is_too_long",
    )


def _with_preceding_states(df: DataFrame, window: str) -> DataFrame:
    """Derive the quote state ``before`` each row from the ``after`` columns, for both initial states of the window.

    A row preserves the state, toggles it or resets it to a constant, so only the last reset and later toggles matter.
    """
    over_preceding = _over_preceding_rows(window)
    with_toggles = df.selectExpr(
        "*", f"count_if(after0 > after1) {over_preceding} as flips"
    )
    with_reset = with_toggles.selectExpr(
        "*",
        f"last(if(after0 = after1, after0 + flips, null), true) {over_preceding} as setting",
    )
    state_exprs = [
        f"int((coalesce(setting, {state}) + flips) % 2) as before{state}"
        for state in _QUOTE_STATES
    ]
    return with_reset.selectExpr("*", *state_exprs)


def _over_preceding_rows(window: str) -> str:
    return f"over ({window} rows between unbounded preceding and 1 preceding)"
