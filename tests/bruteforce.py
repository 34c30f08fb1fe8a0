"""Plain-Python versions of the crawl rules, used to check the Spark plans.

Everything here loads the whole input into memory; it is only for small test
tables.
"""

from __future__ import annotations

import gzip
import re
import zlib

import pyarrow.parquet as pq

EOL = re.compile(r"\r\n|\r|\n")
TOKEN = re.compile(r"[^ \t\n\r\f]+")
BOM = b"\xef\xbb\xbf"


def load(path):
    return pq.read_table(path).to_pylist()


def hidden(path):
    name = path.rsplit("/", 1)[-1]
    return name.startswith(".") or name.startswith("_")


def decode(path, content):
    if content is None or hidden(path):
        return None
    data = bytes(content)
    if path.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    if data.startswith(BOM):
        data = data[3:]
    return data


def files(rows):
    """path -> (row, decoded bytes) for the latest delivery of each readable path."""
    best = {}
    for r in rows:
        data = decode(r["path"], r["content"])
        if data is None:
            continue
        key = (r["fetched_at"], r["fetch_id"])
        cur = best.get(r["path"])
        if cur is None or key > cur[0]:
            best[r["path"]] = (key, r, data)
    return {p: (r, d) for p, (k, r, d) in best.items()}


def text_of(data):
    return data.decode("utf-8", "replace")


def lines(text):
    if text == "":
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return EOL.split(text)


def link(text):
    ls = lines(text)
    return ls[0] if ls else None


def search(fs, keyword):
    if keyword is None:
        return []
    best = {}
    for p, (r, d) in fs.items():
        t = text_of(d)
        hits = sum(1 for ln in lines(t) if keyword in ln)
        if hits == 0:
            continue
        score = hits + (5 if p in keyword else 0)
        lk = link(t)
        cur = best.get(lk)
        if cur is None or p.encode() > cur[0].encode():
            best[lk] = (p, score)
    out = sorted(((lk, s) for lk, (p, s) in best.items()), key=lambda x: (-x[1], x[0].encode()))
    return [(i + 1, lk, s) for i, (lk, s) in enumerate(out)]


def word_count(fs):
    counts = {}
    for p, (r, d) in fs.items():
        for w in TOKEN.findall(text_of(d)):
            counts[w] = counts.get(w, 0) + 1
    return counts


def raw_line_sizes(data: bytes):
    """Per line of raw bytes, its size with its line end."""
    sizes, start, i, n = [], 0, 0, len(data)
    while i < n:
        if data[i] == 0x0A:
            sizes.append(i + 1 - start)
            i += 1
            start = i
        elif data[i] == 0x0D:
            end = i + 2 if i + 1 < n and data[i + 1] == 0x0A else i + 1
            sizes.append(end - start)
            i = start = end
        else:
            i += 1
    if start < n:
        sizes.append(n - start)
    return sizes


def kept_lines(data, limit):
    t = text_of(data)
    return [ln for ln, size in zip(lines(t), raw_line_sizes(data)) if size < limit]


def records(text, delim):
    found = text.split(delim)
    return found[:-1] if found[-1] == "" else found


def rank(pairs):
    out = sorted(pairs, key=lambda x: (-x[1], x[0].encode()))
    return [(i + 1, lk, s) for i, (lk, s) in enumerate(out)]


def search_by(fs, keyword, unit):
    """Ranked links where ``unit(path, text, data)`` lists the units that can match."""
    if keyword is None:
        return []
    best = {}
    for p, (r, d) in fs.items():
        t = text_of(d)
        hits = sum(1 for u in unit(p, t, d) if keyword in u)
        if hits == 0:
            continue
        score = hits + (5 if p in keyword else 0)
        lk = link(t)
        cur = best.get(lk)
        if cur is None or p.encode() > cur[0].encode():
            best[lk] = (p, score)
    return rank([(lk, s) for lk, (p, s) in best.items()])


def file_hits(fs, keyword):
    out = {}
    if keyword is None:
        return out
    for p, (r, d) in fs.items():
        h = sum(1 for ln in lines(text_of(d)) if keyword in ln)
        if h:
            out[p] = h
    return out


def tokens(text):
    return TOKEN.findall(text)


def count_by(fs, key):
    counts = {}
    for p, (r, d) in fs.items():
        for w in tokens(text_of(d)):
            k = (key(p, r), w)
            counts[k] = counts.get(k, 0) + 1
    return counts


HITS_LINE = re.compile(r"^(.*):::///(-?[0-9]+)\Z", re.S)
COUNT_LINE = re.compile(r"^([^\t]+)\t(-?[0-9]+)\Z", re.S)
BIG = 2**63


def parse(rows, pattern):
    """``(file, a, n)`` for distinct well-formed ``(file, line)`` pairs, and the malformed pairs."""
    good, bad = [], []
    for f, line in sorted({(r["file"], r["line"]) for r in rows}):
        body = line[:-1] if line.endswith("\r") else line
        m = pattern.match(body)
        if m and -BIG <= int(m.group(2)) < BIG:
            good.append((f, m.group(1), int(m.group(2))))
        else:
            bad.append((f, line))
    return good, bad


def links_of(fs):
    return {p: link(text_of(d)) for p, (r, d) in fs.items()}


def run_lines(run, hit_rows):
    folder = run["output_dir"].rstrip("/")
    return [r for r in hit_rows if r["file"].rsplit("/", 1)[0] == folder]


def stored_report(runs, terms, hit_rows, fs):
    kw = {t["term_id"]: t["keyword"] for t in terms}
    links = links_of(fs)
    out = {}
    for run in runs:
        if run["finished_at"] is None:
            continue
        keyword = kw.get(run["term_id"])
        good, _ = parse(run_lines(run, hit_rows), HITS_LINE)
        best = {}
        for f, p, n in good:
            if p not in links or links[p] is None:
                continue
            score = n + (5 if keyword is not None and p in keyword else 0)
            lk = links[p]
            cur = best.get(lk)
            if cur is None or (p.encode(), score) > (cur[0].encode(), cur[1]):
                best[lk] = (p, score)
        out[run["run_id"]] = rank([(lk, s) for lk, (p, s) in best.items()])
    return out
