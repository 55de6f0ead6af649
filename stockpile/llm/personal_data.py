"""Personal data: spans proposed by patterns, confirmed by checksums, weighed by their context.

Regular expressions propose spans. Each proposal starts from its kind's
confidence; a passed checksum (Luhn for payment cards, mod 97 for bank
accounts) or a well-formed value raises it, a failed one drops the span, and
words nearby that name the kind raise it further. Spans of at least
``MIN_SCORE`` are reported and masked.

Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from stockpile.llm.texts import per_text, read_documents

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

#: Confidence in a proposal that passed its kind's validator.
CONFIDENCE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.4}

#: Words that, close by, name the kind of a span, in the corpus languages.
CONTEXT = {
    "email": r"e-?mail|contact|write|schreib|correo|courriel",
    "ip": r"ip|address|server|host|adresse|dirección",
    "card": r"card|visa|mastercard|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![+0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])")
_NEARBY = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    """Each maximal run of name characters before an @ that a domain follows."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ip_holds(found: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in found.split("."))


def _card_holds(found: str) -> bool:
    return 12 <= len(digits := _digits(found)) <= 19 and passes_luhn(digits)


def _phone_holds(found: str) -> bool:
    return 9 <= len(_digits(found)) <= 15


def _iban_holds(found: str) -> bool:
    return 15 <= len(account := found.replace(" ", "")) <= 34 and passes_mod97(account)


def _ibans(text: str):
    """Account numbers; groups that follow one, such as a bank code, are left off until the checksum passes."""
    at = 0
    while proposal := _IBAN.search(text, at):
        start, end = proposal.span()
        while end > start and not _iban_holds(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        at = max(end, start + 1)


_PROPOSALS = (
    ("ip", _IP, _ip_holds),
    ("card", _CARD, _card_holds),
    ("phone", _PHONE, _phone_holds),
    ("local_phone", _LOCAL_PHONE, lambda found: True),
)


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """All personal data in a text as (start, end, kind, score), in order."""
    found = [(s, e, "email") for s, e in _emails(text)]
    if re.search("[0-9]", text):
        for kind, pattern, holds in _PROPOSALS:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if holds(m.group())]
        found += [(s, e, "iban") for s, e in _ibans(text)]
    phones = [(s, e) for s, e, kind in found if kind == "phone"]
    spans = []
    for start, end, kind in found:
        if kind == "local_phone" and any(s < end and start < e for s, e in phones):
            continue
        around = text[max(0, start - CONTEXT_CHARS) : start] + " | " + text[end : end + CONTEXT_CHARS]
        score = CONFIDENCE[kind] + CONTEXT_BONUS * bool(_NEARBY[kind].search(around))
        if score >= MIN_SCORE:
            spans.append((start, end, kind, min(1.0, round(score, 2))))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask_text(text: str) -> tuple[str]:
    """The text with each span replaced by its kind; spans that overlap become one."""
    out, last = [], 0
    for start, end, kind, _ in find_spans(text):
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return ("".join(out) + text[last:],)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with the list of its spans.

    NULL and empty texts have none; repeated rows are searched each; an empty
    table gives an empty result.
    """
    return per_text(
        docs,
        lambda text: (find_spans(text),),
        "spans array<struct<start: bigint, end: bigint, kind: string, score: double>>",
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with the same columns, personal data in ``text`` replaced by its kind.

    A NULL text becomes an empty one; ``n_chars``, where present, is brought up to date by the caller.
    """
    others = tuple(c for c in docs.columns if c != "text")
    return per_text(docs, mask_text, "text string", keep=others).select(*docs.columns)


def listed(spans: list[tuple[int, int, str, float]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)


def _digest(text: str) -> tuple:
    spans = find_spans(text)
    base = [s for s in spans if s[2] in KINDS[:4]]
    counts = [sum(s[2] == kind for s in base) for kind in KINDS[:4]]
    return *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans), [s[3] for s in spans]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of personal-data spans of every document of a folder's corpus."""
    return per_text(
        read_documents(spark, folder),
        _digest,
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string,"
        " scores array<double>",
    )
