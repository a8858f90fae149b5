"""Fill-in-the-middle (FIM) transformation of documents for infilling training.

Each text is split at two *unit* boundaries, and the middle is moved to the end. A
:class:`BoundarySet` stores the byte offset of every unit in a batch: rank queries count the units
per text, and one select query maps the sampled indices to both split offsets. No shuffle is needed.
"""

import string
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.llm.boundary_set import BoundarySet
from shelfready.llm.texts import BATCH_BYTES, split_text_batches, sanitize_text

_PARTS = ("prefix", "middle", "suffix")
_PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))

# Whether a byte starts a unit, given the previous byte. A word includes its trailing whitespace and
# a line includes its line feed. The first byte of a text always starts a unit.
_UNIT_START_PREDICATES = {
    "code_point": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transformation.

    Attributes:
        seed: Combined with ``doc_id`` to determine a document's format and split points.
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents that use ``spm``, not ``psm``.
        unit: Split granularity: ``code_point``, ``word`` or ``line``.
        prefix_mark, middle_mark, suffix_mark: Sentinel inserted before each part. Sentinels that
            could overlap are rejected, since the original text could not be restored.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    unit: str = "code_point"
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self):
        if self.unit not in _UNIT_START_PREDICATES:
            raise ValueError(
                f"the unit must be one of: {', '.join(_UNIT_START_PREDICATES)}"
            )
        sentinels = self.marks.values()
        suffixes = [
            sentinel[i:] for sentinel in sentinels for i in range(1, len(sentinel))
        ]
        has_nested = any(inner in outer for inner, outer in permutations(sentinels, 2))
        if has_nested or any(
            sentinel.startswith(suffix)
            for sentinel, suffix in product(sentinels, suffixes)
        ):
            raise ValueError("no mark may contain another, or start as one ends")

    @property
    def marks(self) -> dict[str, str]:
        """Mapping from part name to sentinel."""
        return dict(zip(_PARTS, (self.prefix_mark, self.middle_mark, self.suffix_mark)))


def apply_fim(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to a deterministic sample of the documents.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text`` for
    every row. ``form`` is ``psm`` or ``spm``, according to the part order, or ``plain`` for
    unchanged text. Both lengths are in code points, and are null for plain rows. Text that is null
    (returned as empty), is empty or contains a sentinel is always plain. The split points may
    coincide or fall at either end, leaving a part empty. Rows with the same ID, or with null IDs,
    get the same random values. Empty input produces empty output.
    """
    digest = F.sha2(F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id")), 256)
    draws = [F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    has_sentinel = reduce(or_, map(text.contains, config.marks.values()))
    form = (
        F.when(
            (text == "") | has_sentinel | (draws[2] % 100 >= config.percent), "plain"
        )
        .when(draws[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    docs_with_draws = docs.select("doc_id", sanitize_text()).withColumns(
        {"form": form, "draws": F.array(*draws[:2])}
    )
    unit = config.unit

    def split_partition_texts(batches):
        for batch in split_text_batches(batches, BATCH_BYTES):
            draw_pairs = batch["draws"].flatten().to_numpy().reshape(-1, 2)
            parts = _split_texts(batch["text"].cast(pa.string()), draw_pairs, unit)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "form": batch["form"], **parts}
            )

    parts_ddl = ", ".join(["n_units long", *(f"{part} string" for part in _PARTS)])
    split_docs = docs_with_draws.mapInArrow(
        split_partition_texts,
        f"{docs_with_draws.select('doc_id', 'form').schema.toDDL()}, {parts_ddl}",
    )
    tagged_parts = {
        part: F.concat(F.lit(sentinel), part) for part, sentinel in config.marks.items()
    }
    text_by_form = {
        name: F.concat(*map(tagged_parts.get, order))
        for name, order in _PART_ORDERS.items()
    }
    length_cols = (
        F.when(F.col("form") != "plain", F.length(part).cast("long")).alias(
            f"{part}_chars"
        )
        for part in _PARTS[:2]
    )
    output_text = _select_by_form(text_by_form, plain=F.concat(*_PARTS)).alias("text")
    return split_docs.select("doc_id", "n_units", "form", *length_cols, output_text)


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` output of :func:`apply_fim`."""

    def restore_from_order(order: tuple[str, ...]) -> Column:
        sentinels = [F.lit(config.marks[part]) for part in order]
        tails = [F.split_part("text", sentinel, F.lit(2)) for sentinel in sentinels]
        parts = [
            F.split_part(tail, sentinel, F.lit(1))
            for tail, sentinel in zip(tails, sentinels[1:])
        ]
        return F.concat(*map(dict(zip(order, [*parts, tails[-1]])).get, _PARTS))

    return _select_by_form(
        {name: restore_from_order(order) for name, order in _PART_ORDERS.items()},
        F.col("text"),
    )


def _select_by_form(values: dict[str, Column], plain: Column) -> Column:
    form = F.col("form")
    return (
        F.when(form == "psm", values["psm"])
        .when(form == "spm", values["spm"])
        .otherwise(plain)
    )


def _split_texts(
    texts: pa.StringArray, draws: np.ndarray, unit: str
) -> dict[str, pa.Array | np.ndarray]:
    """Split each text using its pair of random ``draws``; return ``n_units`` and the three parts."""
    _, offsets, data_buffer = pa.concat_arrays([texts]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _UNIT_START_PREDICATES[unit](data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = BoundarySet(is_boundary)

    unit_offsets = boundaries.rank(offsets)
    n_units = np.diff(unit_offsets)
    split_ranks = unit_offsets[:-1, None] + np.sort(draws % (n_units[:, None] + 1))
    split_offsets = boundaries.select(split_ranks.ravel()).reshape(-1, 2)

    part_offsets = np.append(0, np.column_stack([split_offsets, offsets[1:]])).astype(
        np.int32
    )
    parts = pa.StringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), data_buffer
    )
    parts_by_name = {
        name: parts.take(np.arange(i, len(parts), 3)) for i, name in enumerate(_PARTS)
    }
    return {"n_units": n_units, **parts_by_name}
