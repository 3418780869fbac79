"""Column expressions shared by the operators. All are native Catalyst expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_places(x: str | Column, places: int) -> Column:
    """Round half-even to ``places`` decimals of the double's exact binary value.

    ``round``/``bround`` work from the shortest decimal text of a double, which
    differs from the exact value near ties; ``format_number`` rounds the exact
    value. Non-finite values and nulls pass through unchanged.
    """
    x = col(x).cast("double")
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    # format_number rounds values below one unit of the last place down when they lie
    # just above half a unit (0.0005 to 3 places gives 0.000); decide those exactly.
    unit = float(f"1e-{places}")
    half = Decimal(5) * Decimal(10) ** -(places + 1)
    nearest = float(half)
    above_half = F.abs(x) > F.lit(nearest) if Decimal(nearest) <= half else F.abs(x) >= F.lit(nearest)
    below_unit = (F.abs(x) < F.lit(unit)) & above_half
    rounded = F.when(below_unit, F.signum(x) * F.lit(unit)).otherwise(text.cast("double"))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(finite, rounded).otherwise(x)


def replace_text(x: str | Column, old: str, new: str) -> Column:
    """Every occurrence of ``old`` replaced by ``new``."""
    return F.replace(col(x), F.lit(old), F.lit(new))


def base_name(path: str | Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(col(path), "/", -1)


def parent_dir_name(path: str | Column) -> Column:
    """Name of the directory holding the file."""
    return F.substring_index(F.substring_index(col(path), "/", -2), "/", 1)


def last_extension(name: str | Column) -> Column:
    """Text after the last ``.`` of a base name, or null when it has no dot."""
    name = col(name)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1))


def squared_norm(v: str | Column) -> Column:
    return F.aggregate(col(v), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(v: str | Column) -> Column:
    return F.sqrt(squared_norm(v))


def scale_to_unit(v: str | Column) -> Column:
    """``v / |v|`` as doubles; a zero vector stays zero.

    The squared norm is accumulated and applied in one ``aggregate`` call, so the
    norm is computed once per row rather than once per element.
    """
    v = col(v)
    return F.aggregate(
        v,
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda acc: F.transform(
            v, lambda x: F.when(acc > 0, x.cast("double") / F.sqrt(acc)).otherwise(F.lit(0.0).cast("double"))
        ),
    )


def all_finite(v: str | Column) -> Column:
    return F.forall(col(v), lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def argmax(v: str | Column) -> Column:
    """0-based index of the first maximum."""
    v = col(v)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def one_hot(index: str | Column, n: int) -> Column:
    """Dense float indicator of length ``n``; all zeros when the index is out of range."""
    index = col(index)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (i == index).cast("float"))


def _log_normaliser_state(z: Column, temperature: float) -> tuple:
    """Running (max, sum of shifted exps) of ``z / temperature``: a one-pass, overflow-free log-sum-exp."""
    t = F.lit(float(temperature))
    start = F.struct(F.lit(float("-inf")).alias("m"), F.lit(0.0).cast("double").alias("s"))

    def step(acc, x):
        y = x.cast("double") / t
        m = F.greatest(acc["m"], y)
        return F.struct(m.alias("m"), (acc["s"] * F.exp(acc["m"] - m) + F.exp(y - m)).alias("s"))

    return start, step


def softmax(z: str | Column, temperature: float = 1.0) -> Column:
    """Softmax of ``z / temperature`` in double.

    One ``aggregate`` pass finds the maximum and the normaliser together, and
    its finishing step builds the output array, so nothing is recomputed per
    element.
    """
    z = col(z)
    t = F.lit(float(temperature))
    start, step = _log_normaliser_state(z, temperature)
    return F.aggregate(
        z, start, step, lambda acc: F.transform(z, lambda x: F.exp(x.cast("double") / t - acc["m"]) / acc["s"])
    )


def log_softmax(z: str | Column, temperature: float = 1.0) -> Column:
    """Natural log of ``softmax(z / temperature)``, computed without underflow."""
    z = col(z)
    t = F.lit(float(temperature))
    start, step = _log_normaliser_state(z, temperature)
    return F.aggregate(
        z, start, step, lambda acc: F.transform(z, lambda x: x.cast("double") / t - acc["m"] - F.log(acc["s"]))
    )


def base64_text(b: str | Column) -> Column:
    """Unwrapped base64 text of a binary column."""
    return F.regexp_replace(F.base64(col(b)), "[\\r\\n]", "")


def is_jpeg_or_png(content: str | Column) -> Column:
    """Whether a binary column begins like a JPEG or PNG file."""
    start = F.hex(F.substring(col(content), 1, 8))
    return start.startswith("FFD8FF") | (start == "89504E470D0A1A0A")


def is_whole_image(content: str | Column) -> Column:
    """False for empty files and for JPEG and PNG files that stop before their format's end marker."""
    # One character a byte. Inside JPEG pixel data, no marker can occur by chance.
    text = F.decode(col(content), "ISO-8859-1")
    jpeg_end = F.substring_index(text, "\u00ff\u00da", -1).contains("\u00ff\u00d9")
    return (
        F.when(text.startswith("\u00ff\u00d8\u00ff"), jpeg_end)
        .when(text.startswith("\u0089PNG"), text.contains("IEND\u00aeB`\u0082"))
        .otherwise(F.length(col(content)) > 0)
    )
