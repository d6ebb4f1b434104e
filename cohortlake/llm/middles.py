"""Fill-in-the-middle texts: a part is cut out of a document and put behind the rest.

The number of tokens of a text decides where it is cut.  A pattern made for each row then takes the
first a tokens, the next b - a and the rest in one match.  Possessive repetition keeps the match from
ever going back, so its time and memory don't depend on the number of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import read

#: A word with the white space before it, or white space at the end of a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def fill_in_middle(docs: DataFrame, seed: int, percent: int, percent_suffix_first: int) -> DataFrame:
    """Rearrange about ``percent`` of the texts: ``doc_id, text, n, form, output``.

    ``n`` counts a text's tokens.  ``form`` is ``psm`` for prefix, suffix, middle; ``spm``, which
    ``percent_suffix_first`` of the rearranged texts get, for suffix, prefix, middle; and ``plain``
    for texts left as they are.  Markers begin each part.  A hash of ``seed`` and ``doc_id`` decides
    the form and the two cuts, so rows with one id and text are treated alike.

    A null text counts as empty.  Empty texts and those that contain a marker stay plain.  A null
    ``doc_id`` is hashed as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), numbers.alias("h"))

    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | marked | (F.col("h")[2] % 100 >= percent)
    form = F.when(plain, PLAIN).when(F.col("h")[3] % 100 < percent_suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cuts = [F.col("h")[i] % (F.col("n") + 1) for i in range(2)]
    a, b = F.least(*cuts), F.greatest(*cuts)
    unit = F.lit(f"(?:{UNIT})")
    pattern = F.concat(F.lit(r"(?s)\A("), unit, F.lit("{"), a, F.lit("}+)("), unit, F.lit("{"), b - a, F.lit("}+)(.*+)"))
    p, s, m = MARKERS
    order = F.when(F.col("form") == SUFFIX_FIRST, f"{s}$3{p}$1{m}$2").otherwise(f"{p}$1{s}$3{m}$2")
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return rows.withColumn("form", form).select("doc_id", "text", "n", "form", output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made an output from."""
    p, s, m = MARKERS
    # The text had no marker, so each is found only where it was put.
    suffix_first = F.regexp_replace(output, rf"(?s)\A{s}(.*){p}(.*){m}(.*)\z", "$2$3$1")
    prefix_first = F.regexp_replace(output, rf"(?s)\A{p}(.*){s}(.*){m}(.*)\z", "$1$3$2")
    return F.when(form == SUFFIX_FIRST, suffix_first).when(form == PREFIX_FIRST, prefix_first).otherwise(output)


def _part(output: Column, form: Column, marker: int) -> Column:
    """The number of characters after a marker, up to the next one or the end; null for plain texts."""
    at = [F.instr(output, F.lit(m)) for m in MARKERS]
    after_prefix = F.when(form == SUFFIX_FIRST, at[2]).otherwise(at[1])
    end = after_prefix if marker == 0 else F.char_length(output) + 1
    return F.when(form != PLAIN, (end - at[marker] - len(MARKERS[marker])).cast("long"))


def middles_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Half of all documents rearranged for filling in the middle, four fifths of them suffix first."""
    rows = fill_in_middle(read(spark, root, "documents"), seed=42, percent=50, percent_suffix_first=80)
    output, form = F.col("output"), F.col("form")
    return rows.select(
        "doc_id",
        "n",
        "form",
        _part(output, form, 0).alias("prefix_chars"),
        _part(output, form, 2).alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )
