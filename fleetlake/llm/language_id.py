"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Per language, a
bounded sample of labelled texts becomes a raw-content zstandard dictionary;
a text is encoded with every dictionary and gets the language of the smallest
encoding.  Where the runner-up is nearly as small, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Pieces of labelled texts sampled per language, and their characters: the bounds of what is learned.
SAMPLE_PIECES = 128
SAMPLE_CHARS = 2_000
LEVEL = 3
#: Characters encoded at a time, so that the dictionary serves all of a long text.
PIECE_CHARS = 8_000
#: A text whose best encoding is not at least this share smaller than the next is rejected.
MIN_MARGIN = 0.002


def letters(text: Column) -> Column:
    """Lower-case words of the text, without digits and signs: what the encodings compare."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One dictionary per non-null label, from at most ``SAMPLE_PIECES`` pieces of its texts.

    Whole texts are cut into pieces, and any piece may be drawn: per label they
    fall into ``SAMPLE_PIECES`` buckets and each bucket gives the one that
    hashes lowest, so no large group is gathered.  Labels without any letter in
    their sample are left out.
    """
    cut = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{SAMPLE_CHARS}}}"), F.lit(0))
    pieces = labelled.where(F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.posexplode(cut).alias("piece", "text"))
    draw = F.xxhash64("key", "piece")
    drawn = pieces.groupBy("lang", F.pmod(draw, F.lit(SAMPLE_PIECES)).alias("bucket")).agg(F.min(draw).alias("draw"))
    sample = (
        pieces.withColumn("draw", draw)
        .join(F.broadcast(drawn.select("lang", "draw")), ["lang", "draw"])
        .groupBy("lang", "draw")
        .agg(F.max(letters(F.col("text"))).alias("words"))
        .where("words != ''")
        .orderBy("lang", "draw")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row.lang, []).append(row.words)
    return {name: " ".join(words).encode() for name, words in texts.items()}


class Encoder(NamedTuple):
    """Sizes of texts under each language's dictionary."""

    names: Sequence[str]
    compressors: Sequence
    vocabularies: Sequence[frozenset[str]]

    @classmethod
    def of(cls, dictionaries: dict[str, bytes]) -> Encoder:
        import zstandard

        names, compressors = sorted(dictionaries), []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        return cls(names, compressors, [frozenset(dictionaries[name].decode().split()) for name in names])

    def best(self, words: str | None) -> tuple[str, float]:
        """The language of the smallest encoding and its margin, 0 to 1.

        Sizes are whole bytes, so short texts often tie.  The share of words
        that a dictionary lacks then counts as a fraction of a byte; if that
        ties too, the first language by name wins with no margin.
        """
        if not words or not self.names:
            return UNDETERMINED, 0.0
        pieces = [f" {words[i : i + PIECE_CHARS]} ".encode() for i in range(0, len(words), PIECE_CHARS)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), i) for i, c in enumerate(self.compressors))
        if len(sizes) > 1 and sizes[0][0] == sizes[1][0]:
            every = words.split()
            lacks = [sum(w not in known for w in every) / len(every) for known in self.vocabularies]
            sizes = sorted((size + lacks[i], i) for size, i in sizes)
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return self.names[sizes[0][1]], margin


def identify(
    docs: DataFrame, dictionaries: dict[str, bytes], carry: Sequence[str] = ("doc_id",), text: str = "text", prefix: str = ""
) -> DataFrame:
    """The ``carry`` columns with ``lang_pred``, ``score`` and ``accepted``, under names that begin with ``prefix``.

    ``lang_pred`` is a learned language, or ``und`` where the text is null or
    has no letter (or nothing was learned); ``score`` is the share by which the
    best encoding beats the next.  ``accepted`` is false for ``und`` and for
    margins under ``MIN_MARGIN``.  Rows are judged one by one: repeated rows
    give repeated results, an empty table gives none.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder.of(dictionaries)
        for batch in batches:
            found = [encoder.best(words.as_py()) for words in batch]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([name for name, _ in found], pa.string()),
                    pa.array([margin for _, margin in found], pa.float64()),
                    pa.array([name != UNDETERMINED and margin >= MIN_MARGIN for name, margin in found], pa.bool_()),
                ],
                names=["lang_pred", "score", "accepted"],
            )

    # Only the words go through Python; what is carried along stays where it is.
    judged = docs.select(*carry, judge.asNondeterministic()(letters(F.col(text))).alias("__judged"))
    return judged.select(*carry, *[F.col("__judged")[name].alias(prefix + name) for name in ("lang_pred", "score", "accepted")])
