"""Each result computed in the most direct way, for the operators to be held to.

Documents are pairs of id and text.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def connected_components(ids: list, links: list[tuple[int, int]]) -> list:
    """For each row the smallest id in its component, given links between row numbers."""
    group = [{row} for row in range(len(ids))]
    for one, other in links:
        if group[one] is not group[other]:
            group[one] |= group[other]
            for row in group[other]:
                group[row] = group[one]
    return [min((ids[row] for row in rows), key=rank) for rows in group]


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda capital: capital[0].lower(), text or "")
    )
    shingles = (
        [words[at : at + 3] for at in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def simhash_components(docs: list) -> list[tuple]:
    prints = [simhash(text) for _, text in docs]
    rows = range(len(docs))
    links = [
        (a, b)
        for a, b in combinations(rows, 2)
        if (prints[a] ^ prints[b]).bit_count() <= 2
    ]
    ids = [doc_id for doc_id, _ in docs]
    return list(
        zip(ids, (f"{one:016x}" for one in prints), connected_components(ids, links))
    )


def exact_duplicates(docs: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), rank(doc[0]))
    ):
        groups["".join(WORD_PATTERN.findall(text or ""))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), place == 0, sha256(text))
        for text, ids in groups.items()
        for place, doc_id in enumerate(ids)
    ]


def deduplicate_passages(docs: list, window: int = 50) -> list[tuple]:
    """Id, number of words and the words kept."""
    texts = [(doc_id, tuple(WORD_PATTERN.findall(text or ""))) for doc_id, text in docs]
    first = {}
    for doc_id, words in sorted(texts, key=lambda doc: rank(doc[0])):
        for at in range(len(words) - window + 1):
            first.setdefault(words[at : at + window], rank(doc_id))
    result = []
    for doc_id, words in texts:
        kept = list(words)
        for at in range(len(words) - window + 1):
            if first[words[at : at + window]] < rank(doc_id):
                kept[at : at + window] = [None] * window
        result.append((doc_id, len(words), tuple(filter(None, kept))))
    return result


def deduplicate_byte_spans(docs: list, window: int = 400) -> list[tuple]:
    """Id, number of bytes, number of spans removed, the bytes kept and their whole characters."""
    texts = [(doc_id, memoryview((text or "").encode())) for doc_id, text in docs]

    def windows(text: memoryview) -> list[int]:
        starts = range(len(text) - window + 1)
        return [xxhash.xxh3_128_intdigest(text[at : at + window]) for at in starts]

    counts = Counter(one for _, text in texts for one in windows(text))
    result = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for at, one in enumerate(windows(text)):
            if counts[one] > 1:
                gone[at : at + window] = b"\1" * window
        runs = groupby(zip(gone, text), key=lambda byte: byte[0])
        kept = [bytes(byte for _, byte in run) for removed, run in runs if not removed]
        readable = "".join(run.decode(errors="ignore") for run in kept)
        spans = sum(removed for removed, _ in groupby(gone))
        result.append((doc_id, len(text), spans, b"".join(kept), readable))
    return result


def line_chunks(text: str | None, min_lines: int = 2) -> list[list[str]]:
    everything = text.split("\n") if text else []
    lines = {
        number: line
        for number, line in enumerate(everything)
        if WORD_PATTERN.search(line)
    }
    hashes = [
        xxhash.xxh64(line.encode(), seed=42).intdigest() for line in lines.values()
    ]
    turned = [0, *((one << 1 | one >> 63) % 2**64 for one in hashes)]
    rolling = [(own ^ earlier ^ 2**63) for own, earlier in zip(hashes, turned)]
    chunks = [[]]
    for at, number in enumerate(lines):
        chunks[-1].append(number)
        if min_lines <= at + 1 <= len(lines) - min_lines:
            near = rolling[at + 1 - min_lines : at] + rolling[at + 1 : at + min_lines]
            if rolling[at] < min(near):
                chunks.append([])
    bounded, unread = [], iter(rolling)
    for chunk in chunks:
        tied = len({next(unread) for _ in chunk}) < len(chunk)
        stride = min_lines if tied else 8 * min_lines
        while len(chunk) >= stride + min_lines:
            bounded.append(chunk[:stride])
            del chunk[:stride]
        bounded.append(chunk)
    cuts = [0, *(chunk[0] for chunk in bounded[1:]), len(everything)]
    return [everything[start:stop] for start, stop in pairwise(cuts)]


def deduplicate_line_chunks(docs: list, min_lines: int = 2) -> list[tuple]:
    """Id, number of lines, number of lines removed and the text kept."""

    def order(doc: tuple) -> tuple:
        return (
            rank(doc[0]),
            xxhash.xxh64((doc[1] or "").encode(), seed=42).intdigest() ^ 2**63,
        )

    seen, results = set(), {}
    for doc in sorted(set(docs), key=order):
        chunks, kept = line_chunks(doc[1], min_lines), []
        for chunk in chunks:
            filled = [at for at, line in enumerate(chunk) if WORD_PATTERN.search(line)]
            content = tuple(chunk[filled[0] : filled[-1] + 1]) if filled else ()
            if content not in seen:
                kept += chunk
            if len(filled) >= min_lines:
                seen.add(content)
        count = sum(map(len, chunks))
        results[doc] = doc[0], count, count - len(kept), "\n".join(kept)
    return [results[doc] for doc in docs]


def embedding_components(rows: list, threshold: float = 0.95) -> list[tuple]:
    def usable(vector: list | None) -> bool:
        return any(vector or ()) and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def close(a: list, b: list) -> bool:
        if len(a) != len(b):
            return False
        return (
            math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))
            >= threshold
        )

    good = [row for row, (_, vector) in enumerate(rows) if usable(vector)]
    links = [(a, b) for a, b in combinations(good, 2) if close(rows[a][1], rows[b][1])]
    degree = Counter(row for link in links for row in link)
    ids = [vec_id for vec_id, _ in rows]
    smallest = connected_components(ids, links)
    return [
        (ids[row], degree[row], least, ids[row] == least)
        for row, least in enumerate(smallest)
    ]
