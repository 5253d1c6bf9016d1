"""Plain Python versions of what the corpus jobs return, for small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def repeated_lines(docs, min_docs=5, min_chars=40):
    """{doc_id: (lines, dropped, digest)}"""
    held = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            held[lower(line.strip(BLANKS))].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        keep = []
        for line in lines:
            key = lower(line.strip(BLANKS))
            if len(key) < min_chars or len(held[key]) < min_docs or doc == max(held[key]):
                keep.append(line)
        out[doc] = (len(lines), len(lines) - len(keep), sha("\n".join(keep)))
    return out


def _luhn(digits):
    twice = [d * (1 + i % 2) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


PRIVATE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+",
             lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}


def personal_data(docs):
    """{doc_id: (emails, ips, cards, phones, digest)}"""
    out = {}
    for doc, text in docs:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(PRIVATE.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = Counter(s[3] for s in spans)
        out[doc] = (*(counts[kind] for kind in PRIVATE),
                    sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))))
    return out


def conversations(turns):
    """{conv_id: (turns, digest, loss characters, loss digest)}; turns: (conv, turn, role, text)"""
    by = defaultdict(list)
    for conv, turn, role, text in turns:
        by[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in by.items():
        rows.sort()
        loss = "".join(r[3] for r in rows if r[2] == "assistant")
        out[conv] = (len(rows), sha("".join(f"{r[2]}\n{r[3]}\n" for r in rows)), len(loss), sha(loss))
    return out


def url_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return lower(host), re.match(r"[^?#]*", rest[len(host):])[0]


def url_verdict(url, rules, default="allow"):
    """(host, path, rule, verdict)"""
    host, path = url_parts(url)
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, default)))


def text_features(text):
    """(words, their characters, symbols, repeated lines, words in repeated windows)"""
    found = words(text)
    windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    repeated = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1
                for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def repeated_passages(docs, size=13):
    """{doc_id: (words, removed, digest)}"""
    first = {}
    texts = {doc: words(text) for doc, text in docs}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - size + 1):
            first.setdefault(tuple(texts[doc][i:i + size]), doc)
    out = {}
    for doc, w in texts.items():
        gone = {i + k for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < doc
                for k in range(size)}
        out[doc] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def repeated_bytes(docs, size=200):
    """{doc_id: (bytes, removed, spans, digest)}"""
    texts = {doc: (text or "").encode() for doc, text in docs}
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    out = {}
    for doc, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (len(t), sum(gone), spans, sha(bytes(b for b, g in zip(t, gone) if not g)))
    return out


def _components(bags, linked):
    """{doc_id: smallest doc_id linked with it}, by comparing all pairs"""
    top = {doc: doc for doc in bags}

    def root(doc):
        while top[doc] != doc:
            doc = top[doc]
        return doc

    for a in bags:
        for b in bags:
            if a < b and bags[a] and bags[b] and linked(bags[a], bags[b]):
                x, y = sorted((root(a), root(b)))
                top[y] = x
    return {doc: root(doc) for doc in bags}


def _shingles(text, size):
    w = words(text)
    return [tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))] if w else []


def shingle_components(docs, size=4, share=85):
    """{doc_id: (shingles, smallest linked doc_id)}"""
    sets = {doc: set(_shingles(lower(text or ""), size)) for doc, text in docs}
    top = _components(sets, lambda x, y: 100 * len(x & y) >= share * len(x | y))
    return {doc: (len(s), top[doc]) for doc, s in sets.items()}


def near_duplicate_classes(docs, size=5, share=80):
    """{doc_id: smallest linked doc_id}, by the weighted similarity of shingle counts"""
    bags = {doc: Counter(_shingles(text, size)) for doc, text in docs}
    return _components(bags, lambda x, y: 100 * (x & y).total() >= share * (x | y).total())


def collocations(docs, least=100, best=2000):
    """[(lang, rank, phrase, a, l, r, n, score)]; docs: (lang, text)"""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= f[p[i:i + k]]}
        rows = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return out


def vector_codes(rows, parts=16, entries=64, rounds=2):
    """({vec_id: (code, error)}, codebooks); rows: (vec_id, vector), sorted by vec_id"""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(e, part)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(book, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if members[k] else e
                        for k, e in enumerate(book)]
    found = {i: [nearest(books[p], v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books
