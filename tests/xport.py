"""A small writer of SAS XPORT (version 5) files, used only to give the SAS reader test input."""

from __future__ import annotations

import math
import struct


def _rec(text: str) -> bytes:
    return text.ljust(80).encode("ascii")


def _ibm(value) -> bytes:
    """An IBM 370 double; None or NaN is the SAS missing value '.'."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return b"\x2e" + b"\x00" * 7
    if value == 0:
        return b"\x00" * 8
    sign = 0x80 if value < 0 else 0
    v = abs(float(value))
    _, e = math.frexp(v)
    e16 = -((-e) // 4)
    mant = int(round(v / (16.0 ** e16) * (1 << 56)))
    if mant >= 1 << 56:
        mant >>= 4
        e16 += 1
    return bytes([sign | (e16 + 64)]) + mant.to_bytes(7, "big")


def write_xport(path: str, columns: list[tuple[str, str, int]], rows: list[tuple], name: str = "ARRIVALS") -> None:
    """Write ``rows`` to ``path``; ``columns`` are (name, 'num' or 'char', width) with names of at most 8 letters."""
    stamp = "01JAN16:00:00:00"
    out = [
        _rec("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000"),
        _rec("SAS     SAS     SASLIB  9.4     LINUX   " + " " * 24 + stamp),
        _rec(stamp),
        _rec("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
        _rec("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000"),
        _rec("SAS     " + name.ljust(8) + "SASDATA 9.4     LINUX   " + " " * 24 + stamp),
        _rec(stamp + " " * 16 + " " * 40 + "DATA    "),
        _rec(f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(columns):04d}00000000000000000000"),
    ]
    names = b""
    pos = 0
    for i, (col, kind, width) in enumerate(columns):
        width = 8 if kind == "num" else width
        names += struct.pack(
            ">hhhh8s40s8shhh2s8shhl52s", 1 if kind == "num" else 2, 0, width, i + 1, col.upper().encode().ljust(8),
            b" " * 40, b" " * 8, 0, 0, 0, b"  ", b" " * 8, 0, 0, pos, b"\x00" * 52,
        )
        pos += width
    names += b" " * (-len(names) % 80)
    out.append(names)
    out.append(_rec("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000"))
    data = b""
    for row in rows:
        for (col, kind, width), value in zip(columns, row):
            if kind == "num":
                data += _ibm(value)
            else:
                data += (value or "").encode("latin-1")[:width].ljust(width)
    data += b" " * (-len(data) % 80)
    out.append(data)
    with open(path, "wb") as fh:
        fh.write(b"".join(out))
