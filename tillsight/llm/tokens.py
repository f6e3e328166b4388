"""Token counts of texts of any length under a SentencePiece vocabulary.

Ordinary texts are encoded whole. A huge text is encoded in overlapping chunks, whose encodings
are spliced where both have a token boundary that nothing outside the chunk can change: between two
characters that stand side by side in no token of the vocabulary. A single blank after another character
is such a place; texts without blanks, as in Chinese or base64, have others. An overlap without such a
boundary is widened until it has one, and a chunk without any is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import text_function
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

BLANK = "▁"
# A ligature, a wide letter and a letter with a separate accent, which vocabularies that normalise texts write otherwise.
REWRITTEN = "\ufb01\uff21e\u0301"


def neighbours(pieces: list[str]) -> set[str]:
    """All pairs of characters that stand side by side in a token."""
    return {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}


def splice_point(text: str, left: list[int], right: list[int], first: int, end: int, joined: set[str] | None) -> int | None:
    """The first stable boundary in text[first:end] where a token starts in both encodings.

    ``joined`` holds the pairs of characters that a token may hold; without it only blanks are boundaries.
    """
    both = set(left).intersection(right)
    for at in sorted(b for b in both if first < b < end - 1):
        before, here = text[at - 1], text[at]
        if before.isspace() or before == BLANK or here == BLANK:
            continue
        if here == " " and not text[at + 1].isspace():
            return at
        if joined is not None and not here.isspace() and before + here not in joined:
            return at
    return None


def count_long(encode, text: str, chunk: int, overlap: int, joined: set[str] | None = None) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time; ``encode`` gives token starts."""
    begin, total, skip = 0, 0, 0
    starts = encode(text[:chunk])
    end = chunk
    while end < len(text):
        width = overlap
        while True:
            nxt = max(begin, end - width)
            if nxt == begin:  # no stable boundary in the whole chunk: take one twice as long
                end = min(len(text), 2 * end - begin)
                starts = [begin + s for s in encode(text[begin:end])]
                if end == len(text):
                    break
                width = overlap
                continue
            following = [nxt + s for s in encode(text[nxt:nxt + chunk + width])]
            at = splice_point(text, starts, following, nxt, end, joined)
            if at is not None:
                total += sum(skip <= s < at for s in starts)
                begin, skip, starts, end = nxt, at, following, min(len(text), nxt + chunk + width)
                break
            width *= 2
    return total + sum(s >= skip for s in starts)


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text", column: str = "n_tokens",
                 chunk: int = 200_000, overlap: int = 400) -> DataFrame:
    """``docs`` with ``column``: the text's number of tokens, without added special tokens.

    A null or empty text has none. An existing column of that name is replaced.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        from sentencepiece import SentencePieceProcessor

        coder = SentencePieceProcessor(model_proto=model.value)
        pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
        stable = not any(BLANK in piece.lstrip(BLANK) for piece in pieces)
        # Unknown characters side by side are one token, unless the vocabulary spells them in bytes. And characters that
        # are rewritten before they are encoded may have other neighbours then.
        spelled = any(map(coder.is_byte, range(len(pieces))))
        joined = neighbours(pieces) if spelled and coder.normalize(REWRITTEN).lstrip(BLANK) == REWRITTEN else None

        def token_starts(text: str) -> list[int]:
            return [begin for begin, _ in coder.encode(text, return_type="offset_mapping")["offsets"]]

        def count(texts: list[str]) -> list[int]:
            return [count_long(token_starts, t, chunk, overlap, joined) if stable and len(t) > chunk
                    else len(coder.encode(t, return_type="numpy")) for t in texts]

        return count

    return docs.withColumn(column, text_function(start, "n long")(F.col(text_column)))
