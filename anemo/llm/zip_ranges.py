"""Find stored members of a ZIP archive with range reads, without extraction.

Reads the end record, the ZIP64 end record where sizes need one, and the
central directory: a few kilobytes at the end of the file, whatever its size.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

END, END64, LOCATE64, ENTRY, LOCAL = (b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4")
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    size: int
    stored: bool
    header: int


def _read(file: BinaryIO, at: int, length: int) -> bytes:
    file.seek(at)
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"archive ends inside a record at {at}")
    return data


def _directory(file: BinaryIO) -> tuple[int, int]:
    """Offset and length of the central directory."""
    size = file.seek(0, 2)
    # The end record is 22 bytes and a comment of up to 65,535.
    start = max(0, size - 22 - FULL16)
    tail = _read(file, start, size - start)
    at = tail.rfind(END)
    while at >= 0 and (len(tail) - at < 22 or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP archive: no end record")
    count, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if FULL16 == count or FULL32 in (length, offset):
        locator = _read(file, start + at - 20, 20)
        if locator[:4] != LOCATE64:
            raise ValueError("no ZIP64 locator before the end record")
        record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if record[:4] != END64:
            raise ValueError("no ZIP64 end record where the locator points")
        length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def members(file: BinaryIO) -> dict[str, Member]:
    """All members by name; of members with one name the last counts."""
    offset, length = _directory(file)
    data, at, found = _read(file, offset, length), 0, {}
    while at < length:
        if data[at: at + 4] != ENTRY:
            raise ValueError(f"broken central directory at {offset + at}")
        flags, method = struct.unpack_from("<HH", data, at + 8)
        packed, size, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", data, at + 20)
        header = struct.unpack_from("<I", data, at + 42)[0]
        name = data[at + 46: at + 46 + name_length].decode("utf-8" if flags & 0x800 else "cp437")
        extra, end = at + 46 + name_length, at + 46 + name_length + extra_length
        while extra + 4 <= end:
            tag, span = struct.unpack_from("<HH", data, extra)
            if tag == 1:  # ZIP64 sizes: only those that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{span // 8}Q", data, extra + 4))
                size = next(wide) if size == FULL32 else size
                packed = next(wide) if packed == FULL32 else packed
                header = next(wide) if header == FULL32 else header
            extra += 4 + span
        found[name] = Member(name, size, method == 0, header)
        at = end + comment_length
    return found


def data_offset(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a stored member begin in the archive."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed: its records cannot be read by range")
    local = _read(file, member.header, 30)
    if local[:4] != LOCAL:
        raise ValueError(f"no local header for {member.name} at {member.header}")
    name_length, extra_length = struct.unpack_from("<HH", local, 26)
    return member.header + 30 + name_length + extra_length


def read_member(file: BinaryIO, member: Member) -> bytes:
    return _read(file, data_offset(file, member), member.size)
