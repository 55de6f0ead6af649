"""Document fingerprints: chains of content words that follow common words.

Common words are the anchors. After each stands a signature: the anchor with
the next two content words. Lists, tables and navigation hold few common words;
there, each word that no chain holds is a signature of its own. A signature
depends only on the words just before and after it, so a small edit changes few
of them, whatever the text's length and kind. A document's fingerprint is the
set of its signatures, and two documents are as alike as the Jaccard similarity
of these sets. Sets whose lengths differ too much for the wanted similarity are
never compared element by element.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from stockpile.llm.license_templates import _TO_WORDS
from stockpile.llm.texts import TEXTS_AT_ONCE

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are by for is of the that this to was with"
    " das dem den der des die ein eine ist und von"
    " des du est et la le les un une"
    " de del el en es las los que una y".encode().split()
)
CHAIN = 2


def signatures(text: str) -> list[int]:
    """The sorted signature hashes of a text.

    A signature that occurs again counts again, under a hash of its own. Chains
    at the end of the text may be shorter; only a text without words has none.
    """
    content, spots = [], []
    since = CHAIN
    for word in text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split():
        if word in ANCHORS:
            spots.append((word, len(content)))
            since = 0
        else:
            if since >= CHAIN:
                spots.append((word, None))
            content.append(word)
            since += 1
    found: dict[bytes, int] = {}
    hashes = set()
    for word, at in spots:
        chain = word if at is None else b" ".join((word, *content[at : at + CHAIN]))
        times = found[chain] = found.get(chain, 0) + 1
        hashes.add(zlib.crc32(chain, times) - (1 << 31))
    return sorted(hashes)


def add_fingerprints(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """The rows with a fingerprint column, an array of hashes, for each text column in ``names``.

    NULL texts count as empty and have an empty fingerprint. Repeated rows
    stay; an empty table gives an empty result.
    """
    schema = StructType(rows.schema.fields)
    for name in names.values():
        schema = StructType([*[f for f in schema if f.name != name]]).add(name, ArrayType(IntegerType()))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                for text, name in names.items():
                    found = [signatures(t or "") for t in part.column(part.schema.names.index(text)).to_pylist()]
                    columns[name] = pa.array(found, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; 0 where the lengths alone rule out ``at_least``.

    Two empty fingerprints are alike.
    """
    a, b = F.size(left), F.size(right)
    shared = F.size(F.array_intersect(left, right))
    return (
        F.when(F.greatest(a, b) == 0, 1.0)
        .when(F.least(a, b) < F.greatest(a, b) * at_least, 0.0)
        .otherwise(shared / (a + b - shared))
    )


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each signature, in order."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h.cast("bigint") + (1 << 31)), 8, "0")), "")
