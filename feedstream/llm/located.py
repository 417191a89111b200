"""Regular-expression matches with their character offsets, by built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"
BLOCK = 256


def located(text: Column, pattern: str, sign: Column) -> Column:
    """All matches, leftmost and not overlapping: start, end (exclusive), value and the text since the last match.

    Splitting by the pattern gives the pieces between the matches, so running
    lengths of pieces and matches are the offsets. ``sign`` is a cheap condition
    that holds for every text with a match; other texts are not searched.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values,
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))

    def shifted(match: Column, by: Column) -> Column:
        return F.struct((match["start"] + by).alias("start"), (match["end"] + by).alias("end"),
                        match["value"].alias("value"), match["before"].alias("before"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                         pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["found"], match).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda match: shifted(match, state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["found"], moved).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found"))
    no_blocks = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCHES}>").alias("found"))

    def summed(pairs: Column) -> Column:
        # Appending copies an array, so matches are summed up in blocks: texts may hold very many.
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK)),
                             lambda i: F.aggregate(F.slice(pairs, i, BLOCK), nothing, add))
        return F.aggregate(blocks, no_blocks, add_block, lambda state: F.flatten(state["found"]))

    # Inside a lambda the pairs are a value; outside they would be searched again for every block.
    found = F.transform(F.array(pairs), summed)[0]
    return F.when(sign, found).otherwise(F.array().cast(MATCHES))
