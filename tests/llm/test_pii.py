import hashlib
import re

from made_up import ODD_TEXTS, write_documents

from marquee.llm import pii


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}

# Invented addresses and numbers; the cards and the account are published test numbers.
TEXTS = [
    *ODD_TEXTS,
    "mail a@b.c_d@e.fg.h, x.y+z@site.example.org. or @b.c a@b 🎬 q@w.e.",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500005555555559 12 4111111111111111",
    "ip 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8.9 0010.001.000255.1 1.2.3",
    "call +1 (555) 010-9999 or +44 20 7946 0958. +1 5 +12345678 and +1234567890123456",
    "IBAN: GB82 WEST 1234 5698 7654 32 but not GB83 WEST 1234 5698 7654 32",
    "phone (555) 010-1234; number 555-010-1234 " + "x " * 30 + "(555) 010-7777",
    "1" * 30_000 + " a" * 5 + "@" * 50 + "." * 3000,
    "9 " * 5000 + "1.1.1.1 " * 300,
]


def test_matches_plain_python_and_adds_kinds(spark, tmp_path):
    rows = {r.doc_id: r for r in pii.document_personal_data(spark, write_documents(spark, tmp_path, TEXTS)).collect()}
    for doc_id, text in enumerate(TEXTS):
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, valid)) in enumerate(PLAIN.items())
            for m in re.finditer(pattern, text or "")
            if valid(m.group())
        ]
        row = rows[doc_id]
        listed = ",".join(s for *_, s in sorted(spans))
        base = [s for s in row.spans.split(",") if s.split(":")[0] in PLAIN]
        assert ",".join(base) == listed
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(r == k for _, r, _ in spans) for k in range(4)]
    at = TEXTS.index(next(t for t in TEXTS if t and t.startswith("IBAN")))
    assert rows[at].spans == "iban:6:33"
    assert rows[at + 1].spans.startswith("local_phone:6:20")
    assert "7777" not in [TEXTS[at + 1][int(s.split(":")[1]) :][:14] for s in rows[at + 1].spans.split(",")]


def test_account_numbers_end_where_their_country_says(spark, tmp_path):
    # Published example numbers of 16, 20, 22, 24, 27 and 28 characters.
    numbers = [
        "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00",
        "ES91 2100 0418 4502 0005 1332", "FR14 2004 1010 0505 0001 3M02 606", "PL61 1090 1014 0000 0712 1981 2874",
    ]
    after = [" Please pay", " EUR 20", " BANK", " A", ".", " DE89 3704 0044 0532 0130 00"]
    cases = [(form, end) for n in numbers for form in (n, n.replace(" ", "")) for end in after]
    folder = write_documents(spark, tmp_path, [f"to {number}{end}" for number, end in cases])
    rows = {r.doc_id: r.spans.split(",") for r in pii.document_personal_data(spark, folder).collect()}
    for doc_id, (number, end) in enumerate(cases):
        stop = 3 + len(number)
        second = [f"iban:{stop + 1}:{stop + len(end)}"] if end.startswith(" DE") else []
        assert [s for s in rows[doc_id] if s.startswith("iban")] == [f"iban:3:{stop}", *second]
