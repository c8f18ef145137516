"""Line-first quality rules.

Each line is judged by itself: punctuation, navigation and boilerplate rules mark lines to
remove. What remains is the cleaned text. A document is rejected when it fails the document
rules (too few words, or too many words in repeated three-word runs) or when removing lines
takes more than ``max_lost`` of its characters. All rules are built-in column expressions, so a
document is judged where it is read: nothing is shuffled and no document waits for another.

Null or blank text has no words, so it fails ``min_words``. Repeated rows are judged alike.
Columns of the input keep their values; result columns that clash get trailing underscores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import free_name, let, words

SYMBOLS = "#*$%&|<>"
#: A line that consists of these to a large part is boilerplate; lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "cookie settings",
    "accept cookies", "accept all cookies", "enable javascript", "our newsletter", "click here to",
)
MARKS = r"[#*$%&|<>]+|[!?]{2,}"
#: Symbols as prose, prices, recipes and Markdown use them.
ORDINARY = "|".join(
    (
        r"^\s*(#{1,6}|[*>])(?= )",  # heading, list item, quotation
        r"(?<=[\p{L}\p{N}]) ?&(?= ?[\p{L}\p{N}])",
        r"(?<!\$)\$(?= ?\d)|(?<=\d) ?[$%](?![$%])|(?<![^\s(])%(?=\d)",
        r"(?<!#)#(?=\d)|(?<=\p{L})#(?!#)",
        r"(?<!\*)\*{1,3}(?=[\p{L}\p{N}])|(?<=[\p{L}\p{N}.,:;!?)])\*{1,3}(?!\*)",  # emphasis, footnote
    )
)
NAVIGATION = r"( [|»›•·>] [^|»›•·>]*){3}"


@dataclass(frozen=True)
class Rules:
    """Thresholds: ``min_words`` and ``max_repeated`` judge documents, the rest judge lines.

    ``max_marks`` is the share of a line's words that may carry a symbol or a run of exclamation
    or question marks, beside ordinary uses of symbols; ``max_separators`` is the share that may be separators such as ``|``.
    ``max_phrases`` is the share of a line's characters that boilerplate phrases may take, and
    ``max_lost`` the share of a document's characters that line cleaning may remove.
    """

    min_words: int = 50
    max_repeated: float = 0.5
    max_marks: float = 0.2
    max_separators: float = 0.2
    max_phrases: float = 0.4
    max_lost: float = 0.5


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array.

    Most texts repeat no window, which counting distinct window hashes shows. In the others,
    hashes carry their position in the low bits, so one primitive sort brings equal windows
    together. Neighbours with equal hashes are compared word by word.
    """
    none = F.lit(0).cast("long")

    def covered(w: Column, hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        keyed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits) + i)

        def equal(x: Column, y: Column) -> Column:
            p, q = x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int")
            same = (F.get(w, p) == F.get(w, q)) & (F.get(w, p + 1) == F.get(w, q + 1)) & (F.get(w, p + 2) == F.get(w, q + 2))
            return x.bitwiseXOR(y).between(0, mask) & same

        def repeats(s: Column) -> Column:
            both = F.zip_with(
                s, F.slice(s, 2, F.size(s)), lambda x, y: F.when(equal(x, y), F.array(x.bitwiseAND(mask), y.bitwiseAND(mask)))
            )
            return F.array_distinct(F.flatten(F.array_compact(both)))

        zero = F.struct(none.alias("end"), none.alias("n"))
        return F.aggregate(
            F.sort_array(let(F.sort_array(keyed), repeats)),
            zero,
            lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n")),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(w, h)))

    return F.when(F.size(tokens) < 4, none).otherwise(let(tokens, count))


def line_size(line: Column) -> Column:
    """Words of a line; scripts without spaces count one word per ten characters."""
    return F.greatest(F.size(words(line)), F.length(line) / 10)


def separators(line: Column) -> Column:
    """Separators between spaces. Where a line opens quotations, the closing marks are none."""

    def count(marks: str) -> Column:
        return F.regexp_count(line, F.lit(f" [{marks}](?= )"))

    closing = [F.when(line.contains(start), 0).otherwise(count(end)) for start, end in ("«»", "‹›")]
    return reduce(Column.__add__, closing, count("|•·>"))


def line_fails(line: Column, rules: Rules) -> Column:
    """Whether one line is decoration, navigation or boilerplate rather than prose."""
    most = rules.max_marks * line_size(line)
    marks = F.regexp_count(line, F.lit(MARKS))
    unusual = F.regexp_replace(line, ORDINARY, "")
    left = F.regexp_count(unusual, F.lit(MARKS))
    # One mark alone says little about a short line, unless it is a row of symbols.
    marked = (marks > 0) & (marks > most) & (left > most) & ((left > 1) | unusual.rlike(r"[#*$%&|<>]{3}"))
    lowered = F.lower(line)
    has_phrase = reduce(Column.__or__, (lowered.contains(x) for x in BOILERPLATE))
    others = F.regexp_replace(lowered, "|".join(BOILERPLATE), "")
    boilerplate = has_phrase & (F.length(F.trim(others)) < (1 - rules.max_phrases) * F.length(F.trim(lowered)))
    navigation = line.rlike(NAVIGATION) & (separators(line) >= F.greatest(F.lit(3), rules.max_separators * line_size(line)))
    return marked | navigation | boilerplate


def judge(documents: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The input columns plus measures, ``cleaned_text``, ``base_failed`` and ``kept``."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    taken = list(documents.columns)
    name = {c: free_name(taken, c) for c in ("tokens", "lines", "kept_lines")}
    out = {
        c: free_name(taken, c)
        for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned_text", "lost_share", "base_failed", "kept")
    }
    tokens, lines, good = (F.col(f"`{name[c]}`") for c in ("tokens", "lines", "kept_lines"))
    col = {k: F.col(f"`{v}`") for k, v in out.items()}
    blank_free = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.withColumns({name["tokens"]: words(content), name["lines"]: F.split(content, "\n")})
        .withColumns(
            {
                out["n_words"]: F.size(tokens).cast("long"),
                out["word_chars"]: F.length(F.array_join(tokens, "")).cast("long"),
                out["n_symbols"]: F.regexp_count(content, F.lit(f"[{SYMBOLS}]")).cast("long"),
                out["n_dup_lines"]: let(blank_free, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                out["n_repeat_words"]: repeated_words(tokens),
                name["kept_lines"]: F.filter(lines, lambda x: ~line_fails(x, rules)),
            }
        )
        .withColumn(out["cleaned_text"], F.array_join(good, "\n"))
        .withColumn(
            out["lost_share"],
            1 - F.length(col["cleaned_text"]) / F.greatest(F.length(content), F.lit(1)),
        )
        .withColumn(
            out["base_failed"],
            (col["n_words"] < rules.min_words) | (col["n_repeat_words"] > rules.max_repeated * col["n_words"]),
        )
        .withColumn(out["kept"], ~col["base_failed"] & (col["lost_share"] <= rules.max_lost))
        .drop(*name.values())
    )


def clean(documents: DataFrame, text: str = "text", length: str | None = "n_chars", rules: Rules = Rules()) -> DataFrame:
    """Kept documents with their cleaned text, in the input's columns.

    ``length`` names a column that holds the text's length in characters; it follows the text.
    """
    judged = judge(documents.select(*(F.col(f"`{c}`") for c in documents.columns)), text, rules)
    cleaned, kept = (judged.columns[i] for i in (-4, -1))
    new_text = F.col(f"`{cleaned}`")
    columns = [
        new_text.alias(c) if c == text
        else F.length(new_text).cast(documents.schema[c].dataType).alias(c) if c == length
        else F.col(f"`{c}`")
        for c in documents.columns
    ]
    return judged.where(F.col(f"`{kept}`")).select(*columns)
