"""All numbers, dates, addresses and keys in this module are synthetic test data or published examples."""

import re
from datetime import datetime
from ipaddress import IPv6Address

import pytest

from logtide.llm import jobs, personal_formats, pseudonyms
from logtide.llm.feistel import FeistelCipher
from logtide.session import session_options
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import collect_as_dicts, sorted_rows

KEY = "a made-up key"

VALUES = {
    "4111111111111111": ("card", personal_formats.passes_luhn),
    "3782-822463-10005": ("card", personal_formats.passes_luhn),
    "GB82 WEST 1234 5698 7654 32": ("iban", personal_formats.passes_mod_97),
    "DE89370400440532013000": ("iban", personal_formats.passes_mod_97),
    "078-05-1120": ("ssn", personal_formats.is_social_security_number),
    "192.0.02.255": ("ip", personal_formats.is_ip_address),
    "2001:db8:85a3::8a2e:0370:7334": ("ipv6", IPv6Address),
    "FE80::1FF:FE23:4567:890A": (
        "ipv6",
        lambda address: IPv6Address(address).is_link_local,
    ),
    "00:00:5e:00:53:af": ("mac", lambda address: address.startswith("00:")),
    "00-00-5E-00-53-01": (
        "mac",
        lambda address: bytes.fromhex(address.replace("-", "")),
    ),
    "+1 (555) 555-0100": ("phone", lambda number: number.startswith("+1 (")),
    "+44 20 7946 0000": ("phone", lambda number: number.startswith("+44")),
    "Ann.Lee7@example.com": ("email", lambda address: address.endswith("@example.com")),
    "2024-02-29": ("date", datetime.fromisoformat),
    "2024/02/29": ("date", lambda date_str: datetime.strptime(date_str, "%Y/%m/%d")),
    "12/Mar/2025": ("date", lambda date_str: datetime.strptime(date_str, "%d/%b/%Y")),
    "01-May-1987": ("date", lambda date_str: datetime.strptime(date_str, "%d-%b-%Y")),
    "25/12/1999": (
        "date",
        lambda date_str: datetime.strptime(date_str, "%d/%m/%Y").day > 12,
    ),
}


def replaced(text, key=KEY):
    return pseudonyms.rewrite_text(text, FeistelCipher(key))[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("bound", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(bound):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, bound, "t") for value in range(bound)
    ]
    assert sorted(ciphertexts) == [
        FeistelCipher(KEY, inverse=True).permute(value, bound, "t")
        for value in ciphertexts
    ]
    assert sorted(ciphertexts) == list(range(bound))


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_distinct_valid_and_format_preserving(value):
    kind, is_valid = VALUES[value]
    text, spans = pseudonyms.rewrite_text(f"😀 see\n({value}).", FeistelCipher(KEY))
    pseudonym = text[7:-2]
    assert spans == [(kind, 7, 7 + len(value))]
    assert shape(pseudonym) == shape(value) and is_valid(pseudonym)
    assert len({value, pseudonym, replaced(value, "another made-up key")}) == 3
    assert (
        pseudonyms.rewrite_text(pseudonym, FeistelCipher(KEY, inverse=True))[0] == value
    )


def test_accented_email_local_part_is_fully_replaced():
    pseudonym = replaced("françoise.müller@example.com")
    assert "fran" not in pseudonym and "oise" not in pseudonym and len(pseudonym) == 28
    assert (
        pseudonyms.rewrite_text(pseudonym, FeistelCipher(KEY, inverse=True))[0]
        == "françoise.müller@example.com"
    )


def test_detects_email_in_cjk_text_without_spaces():
    assert replaced("联系" * 40 + "ann@example.com") == "联系" * 40 + replaced(
        "ann@example.com"
    )


def test_invalid_values_are_unchanged():
    text = "4111111111111112 666-05-1120 256.1.1.1 1.2.3.4.5 2023-02-29 DE88370400440532013000 x4111111111111111 42"
    assert replaced(text) == text


@pytest.mark.parametrize(
    "text",
    [
        "rows[2000::2]",
        "face::add::bad",
        "2025:10:22:07",
        "25-03-12-10-22-07",
        "12:f8:7e:78:61:b4:bf:e2",
        "30 Feb 2024",
    ],
)
def test_code_timestamps_and_key_fingerprints_are_not_detected_as_pii(text):
    assert replaced(text) == text


def test_equivalent_ipv6_notations_map_to_same_pseudonym():
    notations = [
        "2001:db8::a:17",
        "2001:DB8:0:0:0:0:A:17",
        "2001:0db8:0000:0000:0000:0000:000a:0017",
    ]
    (pseudonym,) = {IPv6Address(replaced(notation)) for notation in notations}
    assert pseudonym != IPv6Address(notations[0])
    assert (
        replaced("[2001:db8::a:17]:443, 2001:db8::a:17: refused")
        == f"[{pseudonym}]:443, {pseudonym}: refused"
    )


def test_replaces_only_client_ip_and_date_in_log_line():
    line = '{} - - [{}:10:22:07 -0400] "GET /feed.xml HTTP/1.1" 200 5120'
    values = ["192.0.2.17", "12/Mar/2025"]
    assert replaced(line.format(*values)) == line.format(*map(replaced, values))


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", replaced("+1 (555) 555-0100")) == "1" + replaced(
        "555.555.0100"
    ).replace(".", "")
    assert replaced("ANN@EXAMPLE.COM").lower() == replaced("ann@example.com")
    formats = {
        "1999-03-04": "%Y-%m-%d",
        "4.3.1999": "%d.%m.%Y",
        "03/04/1999": "%m/%d/%Y",
        "March 4, 1999": "%B %d, %Y",
    }
    formats |= {
        "1999/3/4": "%Y/%m/%d",
        "04/Mar/1999": "%d/%b/%Y",
        "4 Mar 1999": "%d %b %Y",
        "Mar 4, 1999": "%b %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(replaced(text), date_format)
                for text, date_format in formats.items()
            }
        )
        == 1
    )


def test_pseudonymize_preserves_all_rows_with_consistent_pseudonyms(spark):
    docs = make_documents_df(
        spark,
        [(None, "078-05-1120"), (1, "078-05-1120"), (1, "078-05-1120"), (2, None)],
    )
    pseudonym = replaced("078-05-1120")
    actual = sorted_rows(pseudonyms.pseudonymize(docs, KEY), "doc_id", "text")
    assert actual == [(None, pseudonym), (1, pseudonym), (1, pseudonym), (2, "")]


def test_job_replaces_all_pii_and_is_reversible_with_key(spark, odd_corpus):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_table_rows(odd_corpus)}
    with session_options(spark, {jobs.PSEUDONYM_KEY_SETTING: KEY}):
        result = jobs.pseudonymize_documents(spark, odd_corpus)
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\w{1,40}\.\d+@mail"
    )
    is_unchanged = {
        value: value in row["text"]
        for row in collect_as_dicts(result)
        for value in pii_pattern.findall(texts[row["doc_id"]])
    }
    assert len(is_unchanged) > 10
    assert is_unchanged == {
        value: value.isdigit() and not personal_formats.passes_luhn(value)
        for value in is_unchanged
    }
    assert dict(sorted_rows(pseudonyms.restore(result, KEY), "doc_id", "text")) == texts


def test_job_warns_when_key_is_not_configured(spark, empty_corpus):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        assert jobs.pseudonymize_documents(spark, empty_corpus).count() == 0
