"""Personal data in text: anchors found by Aho-Corasick, then local parsers.

One automaton finds the places where personal data can be: at-signs, digits,
plus signs, URL schemes and words such as "account" that announce an
identifier.  A parser for each kind starts at its anchors, expands to the
full span and validates it.  Text between anchors is never parsed.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with a fixed definition, in the order in which they are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that cues and schemes add: account numbers, IPv6 addresses in URLs'
#: place of a host, and URLs that carry a user name.
ADDED_KINDS = ("account", "address")

#: Words that announce an account or document number.
CUES = ("account", "acct", "iban", "passport", "ssn", "customer no", "konto", "cuenta", "compte")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:\s*(?:number|no\.?|nr\.?|#|:|is))*\s*([A-Z]{0,3}[0-9][A-Z0-9]*"
                      r"(?:[ -][A-Z0-9]*[0-9][A-Z0-9]*)*)")
_FOUR_DIGITS = re.compile(r"[0-9]{4}")
_AUTHORITY = re.compile(r"[^\s/?#<>\"']+")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        found.add_word(anchor, anchor)
    found.add_word("://", "://")
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, "cue")
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _valid_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn(digits)


def _valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _valid_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def _expand(text: str, anchors: list[int], pattern: re.Pattern, valid) -> list[tuple[int, int]]:
    """Leftmost matches that start at an anchor and don't overlap; those that
    aren't valid are dropped."""
    out, free = [], 0
    for at in anchors:
        if at >= free and (m := pattern.match(text, at)):
            free = m.end()
            if valid(m.group()):
                out.append((at, free))
    return out


def _emails(text: str, ats: list[int]) -> list[tuple[int, int]]:
    out, free = [], 0
    for at in ats:
        if at < free:
            continue
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            free = m.end()
            out.append((start, free))
    return out


def _added(text: str, cues: list[int], schemes: list[int]) -> list[tuple[str, int, int]]:
    out, free = [], 0
    for at in cues:
        # A cue within the last match could only find a part of it again.
        if at < free or not (m := _ACCOUNT.match(text, at)):
            continue
        free = m.end()
        if _FOUR_DIGITS.search(m.group(1)) and sum(c.isdigit() for c in m.group(1)) >= 6:
            out.append(("account", m.start(1), m.end(1)))
    for at in schemes:
        if m := _AUTHORITY.match(text, at):
            user, _, host = m.group().rpartition("@")
            if user:
                out.append(("address", m.start(), m.end()))
            elif host.startswith("["):
                try:
                    ipaddress.IPv6Address(host[1:].partition("]")[0])
                except ValueError:
                    continue
                out.append(("address", m.start(), m.end()))
    return out


def find(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text: kind, start and end (exclusive) in characters,
    by kind as listed, then start."""
    if not text:
        return []
    ats, pluses, runs, cues, schemes, last = [], [], [], [], [], -2
    for end, kind in _ANCHORS.iter(text):
        if kind == "@":
            ats.append(end)
        elif kind == "+":
            pluses.append(end)
        elif kind == "://":
            schemes.append(end + 1)
        elif kind == "cue":
            cues.append(end + 1)
        else:
            if end != last + 1:
                runs.append(end)
            last = end
    spans = [("email", *s) for s in _emails(text, ats)]
    if runs:
        # These patterns take whole runs of digits, so a match can only start
        # where a run does.
        spans += [("ip", *s) for s in _expand(text, runs, _IP, _valid_ip)]
        spans += [("card", *s) for s in _expand(text, runs, _CARD, _valid_card)]
        spans += [("phone", *s) for s in _expand(text, pluses, _PHONE, _valid_phone)]
        if cues or schemes:
            spans += sorted(set(_added(text, cues, schemes)))
    elif schemes:
        spans += sorted(set(_added(text, [], schemes)))
    return spans


def digest(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; of
    spans that overlap, one mark stands for all."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mark_personal_data(docs: DataFrame, text: str = "text", redacted: bool = False) -> DataFrame:
    """Adds what personal data each text holds to the columns of ``docs``.

    New columns: ``n_email, n_ip, n_card, n_phone``, ``base_sha256`` (of the
    base kinds' spans as :func:`digest` writes them) and ``spans`` (all
    spans).  With ``redacted`` the text itself is replaced.  Whole texts are
    read; a null text stays null and counts as empty.  Existing columns with
    the new names are replaced.
    """
    new = [*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
    kept = [c for c in docs.columns if c not in new]
    source = docs.select(*kept)
    schema = source.withColumns({**{f"n_{k}": F.lit(0).cast("long") for k in BASE_KINDS},
                                 "base_sha256": F.lit(""), "spans": F.lit("")}).schema

    def work(batches):
        for batch in batches:
            columns = {c: batch.column(c) for c in kept}
            counts = {k: [] for k in BASE_KINDS}
            hashes, listed, texts = [], [], []
            for value in columns[text]:
                value = value.as_py()
                spans = find(value)
                base = [s for s in spans if s[0] in counts]
                for kind, n in counts.items():
                    n.append(sum(s[0] == kind for s in base))
                hashes.append(hashlib.sha256(digest(base).encode()).hexdigest())
                listed.append(digest(spans))
                if redacted:
                    texts.append(redact(value, spans) if spans else value)
            if redacted:
                columns[text] = pa.array(texts, columns[text].type)
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), *(pa.array(n, pa.int64()) for n in counts.values()),
                 pa.array(hashes, pa.string()), pa.array(listed, pa.string())], [*kept, *new])

    return source.mapInArrow(work, schema)
