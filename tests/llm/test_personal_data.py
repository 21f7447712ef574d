"""Test PII detection and surrogate consistency. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from floodgauge.llm import queries
from floodgauge.llm.entities import find_mentions, iban_remainder, luhn_remainder
from floodgauge.llm.names import FEMALE_NAME, GIVEN_NAME_KINDS, MALE_NAME, script_name
from floodgauge.llm.personal_data import (
    KEY_SETTING,
    replace_personal_data,
    build_surrogate_table,
)
from floodgauge.llm.surrogates import propose, match_original_format
from floodgauge.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
)

# An example of each PII format, mapped to the pattern its surrogate must match.
PII_REPLACEMENT_PATTERNS = {
    "Jo.Bloggs7@mail.example.org": r"[A-Z][a-z]\.[A-Z][a-z]{5}\d@[a-z]{4}\.[a-z]{7}\.org",
    "иван@пример.рф": r"[а-я]{4}@[а-я]{6}\.рф",
    "+1 (202) 555-0143": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "202.555.0199": r"\d{3}\.\d{3}\.\d{4}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "+442079460001": r"\+44\d{10}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "378282246310005": r"3\d{14}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "203.0.113.7": r"\d+\.\d+\.\d+\.\d+",
    "2001:db8::8a2e:7334": r"2001(:[0-9a-f]*)+",
    "Dr. Quillfeather": r"Dr\. [A-Z]\w+",
    "Mary K. O'Example": r"[A-Z]\w+ K\. [A-Z]\w+",
    "Ольга Примерова": r"[А-Я][а-я]+ [А-Я][а-я]+(ов|ев|ин)а",
}
NON_PII_TEXTS = (
    "Version 2.0 of 2031-04-05 at 12:30:45 cost 1,234,567.89, or 3.1415926535897932.",
    "Released under the GNU General Public License. See section 1.2.3.4.5 and 999.1.1.1.",
    "Order 1234567890123 of std::vector, with Mary and @handle.",
)


def replace_pii(text, key=b"key"):
    for start, end, kind, value in reversed(find_mentions(text)):
        surrogate = match_original_format(
            text[start:end], kind, propose(key, kind, value, 0)
        )
        text = text[:start] + surrogate + text[end:]
    return text


def test_surrogates_are_valid_for_their_type():
    assert luhn_remainder(replace_pii("4111111111111112")) == 0
    assert iban_remainder(replace_pii("GB82WEST12345698765432")) == 1
    for address, version in {"192.0.2.1": 4, "2001:db8::1": 6}.items():
        assert ipaddress.ip_address(replace_pii(address)).version == version
    assert (
        replace_pii("192.0.2.1")
        == replace_pii("192.0.2.1")
        != replace_pii("192.0.2.1", b"other key")
    )


def test_surrogate_names_preserve_gender_and_script():
    for name, kind in GIVEN_NAME_KINDS.items():
        surrogate = replace_pii(f"{name.title()} Example").split()[0].lower()
        assert GIVEN_NAME_KINDS[surrogate] == kind
        assert script_name(surrogate[0]) == script_name(name[0])
    for title, kind in {"Frau": FEMALE_NAME, "Mr.": MALE_NAME}.items():
        assert (
            GIVEN_NAME_KINDS[replace_pii(f"{title} Zuzu Example").split()[1].lower()]
            == kind
        )


@pytest.fixture(scope="module")
def rewritten(strained):
    texts = [
        *PII_REPLACEMENT_PATTERNS,
        *NON_PII_TEXTS,
        "😀 John Exampleton met Mrs Exampleton. EXAMPLETON thanked John.",
        "+1 (202) 555-0143 = 202-555-0143; 4111-1111-1111-1111 = 4111111111111111; "
        "A@B.ORG = a@b.org",
        f"{generate_random_text(60_000, 'long')} 203.0.113.7",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), *[(None, "at 203.0.113.7")] * 60]
    docs_df = add_conflicting_columns(create_documents_df(strained, rows)).selectExpr(
        "*", "text AS original"
    )
    results = replace_personal_data(docs_df, "key", "n_replaced").collect()
    assert to_sorted_tuples(
        (row.doc_id, row.original) for row in results
    ) == to_sorted_tuples(rows)
    assert {row.kind for row in results} == {"extra"}
    assert all((row.n_replaced == 0) == (row.text == row.original) for row in results)
    return {row.original: row.text for row in results}


@pytest.mark.parametrize("original", PII_REPLACEMENT_PATTERNS)
def test_replaces_value_and_preserves_format(rewritten, original):
    assert (
        re.fullmatch(PII_REPLACEMENT_PATTERNS[original], rewritten[original])
        and rewritten[original] != original
    )


def test_non_pii_and_edge_case_texts_are_unchanged(rewritten):
    assert all(
        rewritten[text] == text
        for text in [*NON_PII_TEXTS, *(text for _, text in make_edge_case_rows())]
    )


def test_surrogates_are_consistent_within_and_across_documents(rewritten):
    names_text, variants_text, long_text = (
        next(
            replaced
            for original, replaced in rewritten.items()
            if original and predicate(original)
        )
        for predicate in (
            lambda text: "thanked" in text,
            lambda text: " = " in text,
            lambda text: len(text) > 1000 and text.endswith(".7"),
        )
    )
    given_name, surname = names_text.split()[1:3]
    assert (
        names_text
        == f"😀 {given_name} {surname} met Mrs {surname}. {surname.upper()} thanked {given_name}."
    )
    assert given_name != "John" and surname != "Exampleton"
    for pair in re.sub(r"^\+1|[ ()-]", "", variants_text.lower()).split(";"):
        assert len(set(pair.split("="))) == 1
    assert (
        long_text.split()[-1]
        == rewritten["203.0.113.7"]
        == rewritten["at 203.0.113.7"][3:]
    )


def test_resolves_collisions_in_small_surrogate_space(spark):
    entities = [("phone", str(number)) for number in range(200, 280)]
    entities += [(FEMALE_NAME, f"name{number}") for number in range(60)] + [
        (FEMALE_NAME, "mary")
    ]
    entities_df = create_local_dataframe(spark, entities, "kind string, value string")
    surrogate_rows = build_surrogate_table(entities_df, "key").collect()
    assert to_sorted_tuples(row[:2] for row in surrogate_rows) == to_sorted_tuples(
        entities
    )
    assert len(
        {row.surrogate for row in surrogate_rows} - {value for _, value in entities}
    ) == len(entities)


def test_empty_table(spark):
    assert replace_personal_data(create_documents_df(spark, []), "key").collect() == []


def test_recorded_documents(spark, recorded):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}"
    )
    session = spark.newSession()
    session.conf.set(KEY_SETTING, "key")
    texts = dict(queries.read_table(spark, recorded).select("doc_id", "text").collect())
    pairs = set()
    for doc_id, text, _ in queries.surrogate_texts(session, recorded).collect():
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
        pairs.update(
            zip(
                pii_pattern.findall(texts.pop(doc_id)),
                pii_pattern.findall(text),
                strict=True,
            )
        )
    originals, surrogates = map(set, zip(*pairs))
    assert not texts and len(originals) == len(surrogates) == len(pairs)
    assert not originals & surrogates
