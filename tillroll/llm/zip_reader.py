"""Files inside ZIP archives, found and read by byte ranges.

Only the directory at the end of an archive is read to list its members, so
an archive of any size costs a few small reads.  Archives of more than 4 GiB or
65,535 members use the ZIP64 directory.  Members must be stored without
compression, so that a range of a member is a range of the archive; others in
the archive are passed over.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

# Signatures and fixed parts of the records of the ZIP format.
END = struct.Struct("<4s4H2LH")
END_SIGNATURE = b"PK\x05\x06"
END64_LOCATOR = struct.Struct("<4sLQL")
END64_LOCATOR_SIGNATURE = b"PK\x06\x07"
END64 = struct.Struct("<4sQ2H2L4Q")
END64_SIGNATURE = b"PK\x06\x06"
ENTRY = struct.Struct("<4s6H3L5H2L")
ENTRY_SIGNATURE = b"PK\x01\x02"
LOCAL = struct.Struct("<4s5H3L2H")
LOCAL_SIGNATURE = b"PK\x03\x04"
ZIP64_FIELD = 1
MAX_COMMENT = 65_535
#: A 32-bit field with this value has its real value in the ZIP64 field.
IN_ZIP64 = 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    start: int
    size: int


def read_range(file: BinaryIO, start: int, size: int) -> bytes:
    """Exactly ``size`` bytes from ``start``; a file that ends before is damaged."""
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"{size} bytes expected at {start}, but the archive has only {len(data)}")
    return data


def _directory(file: BinaryIO, length: int) -> tuple[int, int]:
    """Start and size of the central directory."""
    tail_size = min(length, END.size + MAX_COMMENT)
    tail = read_range(file, length - tail_size, tail_size)
    at = tail.rfind(END_SIGNATURE)
    # The signature may also stand in the comment; the true one is followed by a comment that ends the file.
    while at >= 0 and (at + END.size > len(tail) or at + END.size + END.unpack_from(tail, at)[-1] != len(tail)):
        at = tail.rfind(END_SIGNATURE, 0, at)
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    *_, size, start, _ = END.unpack_from(tail, at)
    locator = length - tail_size + at - END64_LOCATOR.size
    if locator >= 0:
        signature, _, end64, _ = END64_LOCATOR.unpack(read_range(file, locator, END64_LOCATOR.size))
        if signature == END64_LOCATOR_SIGNATURE:
            signature, *_, size, start = END64.unpack(read_range(file, end64, END64.size))
            if signature != END64_SIGNATURE:
                raise ValueError("the ZIP64 end record is not where its locator says")
    return start, size


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that did not fit 32 bits taken from the ZIP64 field, which lists them in order."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<2H", extra)
        if kind == ZIP64_FIELD:
            wide = iter(struct.unpack(f"<{size // 8}Q", extra[4 : 4 + size // 8 * 8]))
            return [next(wide) if v == IN_ZIP64 else v for v in values]
        extra = extra[4 + size :]
    return values


def members(file: BinaryIO, length: int, prefixes: tuple[str, ...]) -> list[Member]:
    """Members of the archive ``file`` of ``length`` bytes in some folders, with the place of their data."""
    start, size = _directory(file, length)
    directory = read_range(file, start, size)
    found, at = [], 0
    while at < size:
        entry = ENTRY.unpack_from(directory, at)
        signature, method, packed, full = entry[0], entry[4], entry[8], entry[9]
        name_size, extra_size, comment_size, header = entry[10], entry[11], entry[12], entry[16]
        if signature != ENTRY_SIGNATURE:
            raise ValueError("the central directory is damaged")
        at += ENTRY.size
        name = directory[at : at + name_size].decode("utf-8", "replace")
        extra = directory[at + name_size : at + name_size + extra_size]
        at += name_size + extra_size + comment_size
        if not name.startswith(prefixes) or name.endswith("/"):
            continue
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        full, packed, header = _wide(extra, [full, packed, header])
        local = LOCAL.unpack(read_range(file, header, LOCAL.size))
        if local[0] != LOCAL_SIGNATURE:
            raise ValueError(f"{name} is not where the central directory says")
        found.append(Member(name, header + LOCAL.size + local[-2] + local[-1], full))
    return found
