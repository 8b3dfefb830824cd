"""Read and write WARC 1.1 records and archives in the IIPC Zstandard format.

An archive starts with a skippable frame containing a dictionary. Each record is compressed as a separate frame
to allow random access by offset, and the dictionary compensates for the poor compression of small frames.
"""

import io
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, islice
from typing import BinaryIO

import zstandard

from reviewlens.errors import InvalidInputError

VERSION_LINE = b"WARC/1.1\r\n"
END_OF_RECORD = b"\r\n\r\n"
DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
MIN_TRAINING_SAMPLES = 16


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [VERSION_LINE, "".join(lines).encode(), b"\r\n", block, END_OF_RECORD]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block from an uncompressed stream."""
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise InvalidInputError("a WARC record has no proper header")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(END_OF_RECORD)) != END_OF_RECORD:
            raise InvalidInputError(
                f"the WARC record {fields.get('warc-record-id')} is cut off"
            )
        yield fields, block


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, repeating the records if there are too few for the trainer."""
    samples = list(islice(cycle(records), max(len(records), MIN_TRAINING_SAMPLES)))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0, level=level
    ).as_bytes()


class ArchiveWriter:
    def __init__(self, stream: BinaryIO, dictionary: bytes, level: int):
        compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        )
        self._stream = stream
        self._length = stream.write(
            DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
        )

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        offset = self._length
        self._length += self._stream.write(self._compressor.compress(record))
        return offset, self._length - offset


class ArchiveReader:
    """Reader for a seekable archive whose dictionary is compressed, uncompressed or absent."""

    def __init__(self, stream: BinaryIO):
        magic = stream.read(4)
        size = int.from_bytes(stream.read(4), "little")
        dictionary = stream.read(size) if magic == DICTIONARY_FRAME_MAGIC else b""
        self._stream = stream
        self._first_record = stream.tell() if dictionary else 0
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._decompressor = zstandard.ZstdDecompressor(zstd_dict)

    def records(
        self, offset: int | None = None
    ) -> Iterator[tuple[dict[str, str], bytes]]:
        """Yield records starting at the frame at ``offset`` (default: the first), holding one in memory at a time."""
        self._stream.seek(self._first_record if offset is None else offset)
        buffer = b""
        while buffer or (buffer := self._stream.read(io.DEFAULT_BUFFER_SIZE)):
            frame = self._decompressor.decompressobj()
            chunks = [frame.decompress(buffer)]
            while not frame.eof:
                if not (buffer := self._stream.read(io.DEFAULT_BUFFER_SIZE)):
                    raise InvalidInputError("the archive ends inside a record")
                chunks.append(frame.decompress(buffer))
            buffer = frame.unused_data
            yield from parse_records(io.BytesIO(b"".join(chunks)))
