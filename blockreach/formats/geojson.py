"""Stream features from a GeoJSON FeatureCollection without loading the whole file into memory."""

import json
import re
from collections.abc import Iterator
from typing import IO

_SPACE = re.compile(r"[ \t\r\n]*")
_READ_CHARS = 1 << 20
# A token this close to the end of the buffer may continue in the next chunk.
_LOOKAHEAD = 32


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _JsonCursor:
    """Buffered cursor over a JSON stream that uses the standard decoder to find value boundaries."""

    def __init__(self, stream: IO[str], chunk_size: int):
        self._stream = stream
        self._read_chars = chunk_size
        self._text, self._at = "", 0
        self._decoder = json.JSONDecoder(parse_constant=_reject_constant)

    def _read_more(self) -> bool:
        chunk = self._stream.read(max(self._read_chars, len(self._text) - self._at))
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _SPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def expect(self, *delimiters: str) -> str:
        """Consume and return the next token, which must be one of ``delimiters``."""
        token = self.peek()
        if token not in delimiters:
            raise ValueError(
                f"expected {' or '.join(delimiters)} but found {token or 'the end of the file'}"
            )
        self._at += 1
        return token

    def value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or error.pos + _LOOKAHEAD > len(self._text)
                if not (maybe_truncated and self._read_more()):
                    raise ValueError(error.msg) from error
                continue
            if end + _LOOKAHEAD <= len(self._text) or not self._read_more():
                start, self._at = self._at, end
                return self._text[start:end]

    def members(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield at the start of each object member or array element. The caller must consume it."""
        self.expect(open_token)
        token = self.expect(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield
            token = self.expect(",", close_token)


def iter_feature_texts(stream: IO[str], chunk_size: int = _READ_CHARS) -> Iterator[str]:
    """Yield the raw JSON text of each feature, regardless of how the file is formatted.

    Raises ``ValueError`` unless the stream is exactly one JSON object with one ``features`` array.
    Some features may be yielded before the error is raised.
    """
    cursor = _JsonCursor(stream, chunk_size)
    array_count = 0
    for _ in cursor.members("{", "}"):
        key = json.loads(cursor.value())
        if not isinstance(key, str):
            raise ValueError("a member has no name")
        cursor.expect(":")
        if key == "features":
            array_count += 1
            yield from (cursor.value() for _ in cursor.members("[", "]"))
        else:
            cursor.value()
    if cursor.peek() or array_count != 1:
        raise ValueError("not one object with one features array")
