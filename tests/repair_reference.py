"""Plain-Python repair of export lines, used as a brute-force reference."""

import re

EMAIL = re.compile(r"[\w.+-]*[\w.-]@(\w+\.)+\w{2,}", re.ASCII)


def is_end(value):
    last = value.rstrip("~").split("~")[-1]
    inner = last[1:-1] if len(last) >= 2 else ""
    return EMAIL.fullmatch(inner) is not None


def by_file(lines):
    files = {}
    for f, n, v in lines:
        files.setdefault(f, {})[n] = v
    return {f: sorted(d.items()) for f, d in files.items()}


def stretches(lines):
    out = []
    for f, rows in by_file(lines).items():
        body = rows[1:]
        cur = []
        for n, v in body:
            cur.append((n, v))
            if is_end(v):
                out.append((f, cur))
                cur = []
        if cur:
            out.append((f, cur))
    return out


def repair(lines, width=56):
    records, rejects = [], []
    for f, st in stretches(lines):
        text = "".join(v for _, v in st)
        fields = text.split("~")
        if len(fields) % width == 0:
            for i in range(len(fields) // width):
                records.append((f, st[0][0], i, tuple(fields[i * width:(i + 1) * width])))
        else:
            rejects.append((f, st[0][0], len(st), len(fields)))
    return records, rejects


def repair_file_scope(lines, width=56):
    records, rejects = [], []
    for f, rows in by_file(lines).items():
        text = "".join(v + "~" if is_end(v) else v for _, v in rows[1:])
        fields = text.split("~")
        while fields and fields[-1] == "":
            fields.pop()
        for i in range(0, len(fields), width):
            group = fields[i:i + width]
            if len(group) == width:
                records.append((f, i // width, tuple(group)))
            else:
                rejects.append((f, len(group)))
    return records, rejects
