"""Personal data replaced by surrogates of the same kind and format.

A surrogate comes from a keyed permutation (a Feistel network over characters) of all
strings with the same format: digits stay digits, vowels vowels, capitals capitals, and
accented letters accented. One value therefore gets the same surrogate in every document,
and two values never share one, without comparing documents. Addresses keep valid octets,
card numbers their check digit, names their title and last letter, which carry gender. Letters of any script are replaced by
letters of the same script, and no value is its own surrogate.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import sys
import unicodedata
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Digits alone are a phone number only after a word that says so; else they may be an id.
_PHONE = (
    r"(?:(?=[+(\d])(?<![\w+(.,/-])(?!\d{1,2}(?P<day>[ ./-])\d{1,2}(?P=day)(?:19|20)\d\d(?!\d))(?:"
    r"(?:(?:\+|00 ?)1[ .-]?|1[ .-](?=\(?[2-9]))\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"  # +1 415 555 0100
    r"|(?:\([2-9]\d\d\) ?|[2-9]\d\d(?P<sep>[ .-]))[2-9]\d\d(?(sep)(?P=sep)|[ .-])\d{4}"  # (415) 555-0100, 415-555-0100
    r"|00[3-5]\d{9,12}"  # 0049301234567
    rf"|(?:\+|00 ?(?!\d{{8}}))(?=[1-9])(?=(?:[ ./()-]{{0,3}}\d){{8}}){_COUNTRY}[ ./-]?(?:\(0\) ?)?\(?\d{{1,11}}\)?(?:[ ./-]\d{{2,8}}){{0,4}}"
    r"|(?<!\d )(?=(?:[ ./()-]{0,3}\d){9})(?:\(0[1-9]\d{0,4}\) ?|0[1-9]\d{0,4}(?: ?[/-] ?| ))\d{2,8}(?:[ -]\d{2,5}){0,4}"  # 030 1234567
    r"|0[1-9](?:\.\d\d){4})"
    r"|(?=[TtPpFfMmCc])\b(?i:tel|telephone|telefon|téléphone|teléfono|phone|fon|fax|mobile?|cell|call)\b[.:]{0,2} ?(?:\d{7,15}|\d{3}[ -]\d{4}))"
    r"(?![\w:]|[.,/-]\d)"
)
# What no surname starts with; scripts without capitals have none of these.
_SMALL = "".join(c for c in map(chr, range(97, 0xFFFF)) if unicodedata.category(c) == "Ll")
_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){3}(?![\w-])",
    "phone": _PHONE,
    "name": rf"\b(?:Mr|Mrs|Ms|Herr|Frau|Sr|Sra|Mme)\.? [^\W\d_]{{2,}}(?: (?![{_SMALL}])[^\W\d_]{{2,}})?",
}
_ENTITY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in _PATTERNS.items()))
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
            "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
            "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
            "çčćďłñńňřśšťžź", "ÇČĆĎŁÑŃŇŘŚŠŤŽŹ", "ãåæøõőűůąęěýō", "ÃÅÆØÕŐŰŮĄĘĚÝŌ",
            "йщ", "ЙЩ", "ёыії", "ЁЫІЇ", "αεηιουω", "ΑΕΗΙΟΥΩ", "άέήίόύώ", "ΆΈΉΊΌΎΏ",
            "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "אבגדהוזחטיכלמנסעפצקרשת",
            "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦付方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严武戴莫孔向汤",
            "伟芳娜秀英敏静丽强磊军洋勇艳杰娟涛明超兰霞平刚桂芬玲华红玉萍鹏辉建国文斌宇浩凯健俊帆雪婷慧莹倩佳琳欣怡梅春云飞"]
_PLACE = {c: (group, i) for group in _CLASSES for i, c in enumerate(group)}


_OTHERS: dict[tuple[str, str], str] = {}  # all other letters and digits, filled when first needed


def _script(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").split(" ")[0], unicodedata.category(char)


def _place(char: str) -> tuple[str, int] | None:
    """The characters that may stand for ``char``, and its place among them; None if it stays."""
    if char in _PLACE or char.isascii():
        return _PLACE.get(char)
    if not _OTHERS:
        found = defaultdict(list)
        for c in map(chr, range(128, sys.maxunicode)):
            if c not in _PLACE and unicodedata.category(c) in ("Lu", "Ll", "Lo", "Nd"):
                found[_script(c)].append(c)
        _OTHERS.update({k: "".join(v) for k, v in found.items()})
    group = _OTHERS.get(_script(char), "")
    return (group, group.index(char)) if len(group) > 1 and char in group else None


_PREFIX = re.compile(
    rf"(?:[^\W\d_]+[.:]* ?)?(?:(?:\+|00 ?){_COUNTRY}[ ./-]?(?:\(0\))?|1(?=[ .-])|\(?0)?")


def _mix(values: list[int], sizes: list[int], key: bytes, back: bool = False, rounds: int = 8) -> list[int]:
    """A keyed permutation of all value lists with these sizes, or its inverse."""
    halves = [range(0, len(values), 2), range(1, len(values), 2)]
    values = list(values)
    for r in reversed(range(rounds)) if back else range(rounds):
        fixed, moved = halves[r % 2], halves[1 - r % 2]
        seen = repr((r, sizes, [values[i] for i in fixed])).encode()
        stream = hmac.new(key, seen, hashlib.sha256).digest()
        while len(stream) < 4 * len(moved):
            stream += hmac.new(key, stream[-32:] + seen, hashlib.sha256).digest()
        for n, i in enumerate(moved):
            step = int.from_bytes(stream[4 * n : 4 * n + 4])
            values[i] = (values[i] + (-step if back else step)) % sizes[i]
    return values


def _permute(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation that leaves no value list as it is."""
    if not values:
        return []
    # One step on between mixing and unmixing: what differs there differs here too.
    mixed = _mix(values, sizes, key)
    mixed[0] = (mixed[0] + 1) % sizes[0]
    return _mix(mixed, sizes, key, back=True)


def _letters(text: str, key: bytes) -> str:
    places = [(i, *place) for i, c in enumerate(text) if (place := _place(c))]
    out = list(text)
    new = _permute([p for _, _, p in places], [len(g) for _, g, _ in places], key)
    for (i, group, _), v in zip(places, new):
        out[i] = group[v]
    return "".join(out)


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _name(name: str, key: bytes) -> str:
    # Only scripts with capitals have last letters that carry gender.
    last = name[-1] if name[-1].lower() != name[-1].upper() else ""
    return _letters(name[: len(name) - len(last)], key + last.lower().encode()) + last


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement for a value; equal values get equal ones, different ones differ."""
    key = key + kind.encode()
    if kind == "address":
        return ".".join(map(str, _permute([int(x) for x in value.split(".")], [256] * 4, key)))
    if kind == "email":
        head, dot, top = value.rpartition(".")
        return _letters(head, key) + dot + top
    if kind == "phone":
        # Country and trunk prefix stay, so one number has one surrogate however it is written.
        at = _PREFIX.match(value).end()
        digits = iter(_letters("".join(re.findall(r"\d", value[at:])), key))
        return value[:at] + re.sub(r"\d", lambda _: next(digits), value[at:])
    if kind == "name":
        # Each part by itself, so a surname has one surrogate with and without given name.
        title, *given, surname = value.split(" ")
        return " ".join([title, *(_name(g, key + b"given") for g in given), _name(surname, key)])
    digits = re.sub(r"\D", "", value)
    if _check_digit(digits[:-1]) == digits[-1]:
        body = _letters(value[:-1], key + b"valid")
        return body + _check_digit(re.sub(r"\D", "", body))
    # Numbers with a wrong check digit keep it wrong by the same difference.
    off = (int(digits[-1]) - int(_check_digit(digits[:-1]))) % 10
    body = _letters(value[:-1], key + b"valid")
    return body + str((int(_check_digit(re.sub(r"\D", "", body))) + off) % 10)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and the number of replaced values.

    ``n_entities`` counts replacements, ``kinds`` lists them in order. A null text stays null
    and has none.
    """
    ship_by_value()
    secret = key.encode()

    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            kinds: list[str] = []

            def put(m: re.Match) -> str:
                kinds.append(m.lastgroup)
                return surrogate(m.lastgroup, m[0], secret)

            rows.append((None if text is None else _ENTITY.sub(put, text), kinds))
        return pd.DataFrame(rows, columns=["text", "kinds"])

    done = docs.withColumn("_done", F.pandas_udf(run, "text string, kinds array<string>")(F.col(text_col)))
    return done.withColumns({text_col: F.col("_done.text"), "kinds": F.col("_done.kinds"),
                             "n_entities": F.size("_done.kinds").cast("long")}).drop("_done")
