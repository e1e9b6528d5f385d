"""Fingerprints of documents that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs.
Each paragraph's digest is added to three cells, which keep a count and the
XOR of what they hold.  Subtracting the tables of two versions cancels all
that they share.  Cells with a single digest left give it away, removing it
from its other cells uncovers more, and so on until every differing digest is
known.  A fingerprint holds the number of digests too, so two fingerprints tell
the likeness of short or slightly changed texts.  If peeling fails, they were
too small for the difference, and larger sketches are tried.

Everything here is built from column expressions, so a comparison adds no
shuffle to the query that holds both versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph ends with its line, or after this many characters at the next
# sentence end or word with one of a few last letters: places that an edit
# elsewhere doesn't move.
PARAGRAPH_CHARS = 160
# The beginning of a text is cut finer, into runs of a few words, so that short
# texts have several paragraphs too.
HEAD_CHARS = 120
HEAD_PARAGRAPH_CHARS = 12
# Cells of a fingerprint, and of the tables tried in a comparison.
FINGERPRINT_CELLS = 12
TABLE_CELLS = (18, 54, 162, 486)
# Digests that each of a long text's tables receives, about.
DIGESTS_PER_TABLE = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a null or blank text."""
    text = F.coalesce(text, F.lit(""))
    fine = rf"[^\n]{{{HEAD_PARAGRAPH_CHARS},}}?(?=\s)|[^\n]+"
    coarse = rf"[^\n]{{{PARAGRAPH_CHARS},}}?[.!?aens](?=\s)|[^\n]+"
    parts = F.concat(
        F.regexp_extract_all(F.substring(text, 1, HEAD_CHARS), F.lit(fine), F.lit(0)),
        F.regexp_extract_all(F.substring(text, HEAD_CHARS + 1, 2**31 - 1), F.lit(coarse), F.lit(0)))
    return F.array_distinct(F.transform(F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != ""), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(2**32 - 1))


def _member(digest: Column, cells: int) -> Column:
    """A digest with its check and its three cells, one in each third of the table."""
    third = F.lit(cells // 3)
    places = [F.pmod(F.shiftrightunsigned(digest, 12 * k + 8), third).cast("int") + k * (cells // 3) for k in range(3)]
    return F.struct(digest.alias("key"), _check(digest).alias("check"), *(p.alias(f"p{k}") for k, p in enumerate(places)))


def _table(digests: Column, cells: int) -> Column:
    """The lookup table of some digests: for each cell how many it holds, and the XOR of these and of their checks."""
    def combined(here: Column, field: str) -> Column:
        return F.aggregate(here, F.lit(0).cast("long"), lambda x, m: x.bitwiseXOR(m[field]))

    def of_third(members: Column, k: int) -> Column:
        places = F.sequence(F.lit(k * (cells // 3)), F.lit((k + 1) * (cells // 3) - 1))
        return F.transform(places, lambda place: _let(
            F.filter(members, lambda m: m[f"p{k}"] == place),
            lambda here: F.struct(F.size(here).alias("n"), combined(here, "key").alias("keys"), combined(here, "check").alias("checks"))))

    return _let(F.transform(digests, lambda d: _member(d, cells)),
                lambda members: F.concat(*(of_third(members, k) for k in range(3))))


def _without(cell: Column, members: Column, place: Column) -> Column:
    """A cell after taking out the members that it holds, each with the sign of its side."""
    def one(c: Column, m: Column) -> Column:
        here = (m["p0"] == place) | (m["p1"] == place) | (m["p2"] == place)
        return F.when(here, F.struct(
            (c["n"] - m["sign"]).alias("n"), c["keys"].bitwiseXOR(m["key"]).alias("keys"),
            c["checks"].bitwiseXOR(m["check"]).alias("checks"))).otherwise(c)
    return F.aggregate(members, cell, one)


def _subtract(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["keys"].bitwiseXOR(b["keys"]).alias("keys"),
        a["checks"].bitwiseXOR(b["checks"]).alias("checks")))


def _peel(table: Column, cells: int) -> Column:
    """All digests in a difference of tables, or null if some can't be told apart."""
    def single(cells_now: Column) -> Column:
        alone = F.filter(cells_now, lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["keys"])))
        return F.array_distinct(F.transform(
            alone, lambda c: _member(c["keys"], cells).withField("sign", c["n"])))

    def step(state: Column, _: Column) -> Column:
        return _let(single(state["cells"]), lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda c, i: _without(c, found, i)).alias("cells"),
            F.concat(state["found"], found["key"]).alias("found"))))

    start = F.struct(table.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(cells, 30))), start, step,
        lambda state: F.when(F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0)), state["found"]))


def _differences(one: Column, other: Column) -> Column:
    """How many digests only one of two texts has, by sketches in proportion to their length.

    Digests are dealt over small tables by their value, so that the work grows
    with the length of the texts.  Each pair of tables is subtracted and
    peeled, and built anew with three times the cells as long as that fails.
    Digests that share all their cells at every size, which is all but
    impossible, count as different.
    """
    tables = F.greatest(F.size(one), F.size(other), F.lit(1)) / DIGESTS_PER_TABLE

    def solve(a: Column, b: Column) -> Column:
        tries = [F.array_size(_peel(_subtract(_table(a, n), _table(b, n)), n)) for n in TABLE_CELLS]
        return F.coalesce(*tries, F.size(a) + F.size(b))

    def part(digests: Column, count: Column, i: Column) -> Column:
        return F.filter(digests, lambda d: F.pmod(d, count) == i)

    return _let(F.ceil(tables), lambda count: F.aggregate(
        F.sequence(F.lit(0).cast("long"), count - 1), F.lit(0),
        lambda total, i: total + _let(F.struct(part(one, count, i).alias("a"), part(other, count, i).alias("b")),
                                      lambda both: solve(both["a"], both["b"]))))


def fingerprint(digests: Column) -> Column:
    """``size``, the number of digests, and ``cells``, their lookup table."""
    return F.struct(F.size(digests).alias("size"), _table(digests, FINGERPRINT_CELLS).alias("cells"))


def fingerprint_text(found: Column) -> Column:
    """A fingerprint as hexadecimal digits; equal texts have equal ones."""
    digits = lambda number, places: F.lpad(F.hex(number), places, "0")
    cell = lambda c: F.concat(digits(c["n"].cast("long"), 8), digits(c["keys"], 16), digits(c["checks"], 8))
    return F.lower(F.concat(digits(found["size"].cast("long"), 8), F.array_join(F.transform(found["cells"], cell), "")))


def compared_fingerprints(one: Column, other: Column) -> Column:
    """The number of digests that only one of two fingerprints holds; null if they are too small to tell."""
    return F.array_size(_peel(_subtract(one["cells"], other["cells"]), FINGERPRINT_CELLS))


def compare_versions(rows: DataFrame, text: str, versions: dict[str, str]) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` and its likeness to other versions.

    ``versions`` maps columns that hold another version's text to the name of
    the likeness that is added for each: the share of paragraphs in common, 1
    for equal texts and 0 for unrelated ones.  Fingerprints are added as
    ``<column>_fingerprint``, in place of columns of that name.  All other
    columns and all rows stay as they are; a null text counts as an empty one,
    and two empty texts are alike.
    """
    columns = [text, *versions]
    digested = rows.withColumns({f"_{c}_digests": paragraph_digests(F.col(c)) for c in columns})
    sketched = digested.withColumns({f"_{c}_sketch": fingerprint(F.col(f"_{c}_digests")) for c in columns})

    def likeness(other: str) -> Column:
        a, b = F.col(f"_{text}_sketch"), F.col(f"_{other}_sketch")
        differing = F.coalesce(compared_fingerprints(a, b), _differences(F.col(f"_{text}_digests"), F.col(f"_{other}_digests")))
        return F.when(a["size"] + b["size"] == 0, 1.0).otherwise(1 - differing / (a["size"] + b["size"]))

    return sketched.withColumns(
        {f"{c}_fingerprint": fingerprint_text(F.col(f"_{c}_sketch")) for c in columns}
        | {name: likeness(c) for c, name in versions.items()}
    ).drop(*(f"_{c}_{kind}" for c in columns for kind in ("digests", "sketch")))
