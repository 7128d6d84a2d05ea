"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression. Patterns are written so that matching stays linear in the text and
needs no deep recursion on long runs: a pattern that could start anywhere within a run of its own
characters starts only at the run's beginning or where the last match ended (``\\G``), and separators
that a pattern may not use are first replaced one for one by a character outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.names import free_name
from tickflow.llm.spans import no_spans, spans_of_kind

BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|correo|courriel)",
    "ip": r"(?i)\b(ip|host|server|addr|client|login)",
    "card": r"(?i)\b(card|credit|visa|pay|karte|carte|tarjeta)",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|tel[eé]fono)",
    "iban": r"(?i)\b(iban|account|konto|compte|cuenta|bank)",
}


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double (its digits summed); the total must end in 0."""
    weighted = F.transform(
        _characters(F.reverse(digits)),
        lambda c, i: F.when(i % 2 == 1, F.translate(c, "0123456789", "0246813579")).otherwise(c).cast("int"),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """An account number with its first four characters moved to the end, letters read as 10 to 35, leaves 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(_characters(moved), F.lit(0), step) == 1


def _score(kind: str, base: float):
    return lambda before: F.when(before.rlike(_CONTEXT[kind]), min(1.0, base + 0.15)).otherwise(base)


def personal_data_spans(text: Column) -> Column:
    """All spans of a text, by kind and start. Scores: 0 to 1, higher with a confirming word just before the span."""
    # A dot that does not join two labels cannot be part of a domain; an underscore is as good before the "@".
    joined_dots = F.regexp_replace(text, r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\.", "_")
    # A blank or hyphen that is not between two digits cannot be part of a card number.
    joined_digits = F.regexp_replace(text, r"(?<![0-9])[ -]|[ -](?![0-9])", "x")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    digits = lambda value: F.char_length(_digits(value))
    return F.concat(
        spans_of_kind(
            joined_dots, "email", F.contains(text, F.lit("@")),
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++",
            lambda value: F.lit(True), _score("email", 0.85),
        ),
        spans_of_kind(
            text, "ip", text.rlike(r"\.[0-9]++\.[0-9]++\.[0-9]"),
            r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
            lambda value: value.rlike(rf"^{part}(?:\.{part}){{3}}$"), _score("ip", 0.7),
        ),
        spans_of_kind(
            joined_digits, "card", text.rlike(r"[0-9][0-9 -]{14}"), r"[0-9][0-9 -]{15,}+",
            lambda value: digits(value).between(16, 19) & passes_luhn(_digits(value)), _score("card", 0.8),
        ),
        spans_of_kind(
            text, "phone", F.contains(text, F.lit("+")), r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: digits(value).between(8, 15), _score("phone", 0.75),
        ),
        spans_of_kind(
            text, "iban", text.rlike(r"[A-Z][A-Z][0-9][0-9][ A-Z0-9]{11}"),
            r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
            passes_mod97, _score("iban", 0.85),
        ),
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, personal_data)``: one row per row of ``docs`` with its spans (none for a null or empty text)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), text.alias("_text")).select(id_col, personal_data_spans(F.col("_text")).alias("personal_data"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind, such as ``<EMAIL>``; nulls stay null.

    Of overlapping spans the first is replaced, and what a later one adds beyond it.
    """
    working = free_name(docs, "_personal_data")
    spans, text = F.col(working), F.col(text_col)
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["end"] > state["at"], F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["done"], before, mark).alias("done"))

    by_start = F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    redacted = F.aggregate(by_start, nothing, replace, lambda state: F.concat(state["done"], F.substr(text, state["at"] + 1)))
    found = docs.select("*", F.when(text.isNotNull(), personal_data_spans(text)).otherwise(no_spans()).alias(working))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, redacted).otherwise(text)).drop(working)
