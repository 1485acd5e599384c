"""Replaces personal data and secrets by keyed surrogates.

A surrogate depends on the key and the entity alone, so an entity reads the
same in all documents, and without the key nobody can go back. It keeps the
entity's kind and format: digits stay digits, letters keep case and script,
card numbers keep a valid check digit, addresses move to reserved domains, and
names keep their gender's ending. All distinct entities of the corpus are
checked against each other: if two would get the same surrogate, or one would
get a value that the corpus really holds, the later one moves on to its next.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

KEY_SETTING = "spark.cornerstat.surrogateKey"

#: Titles before names, with the gender that they tell: m, f, or n for neither.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "n", "Prof": "n", "Herr": "m", "Frau": "f",
    "Monsieur": "m", "Madame": "f", "Mademoiselle": "f", "Señor": "m", "Señora": "f", "Señorita": "f",
    "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f",
}
#: Given names by gender; one of them before a capitalised word is taken for a full name. Names that are
#: everyday words too (Mark, Will, Grace, May) aren't listed.
GIVEN = {
    "m": """
        James John Robert Michael William David Richard Thomas Charles Peter Paul Joseph Daniel Matthew Anthony Donald Steven
        Stephen Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric
        Jonathan Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Adam
        Nathan Henry Douglas Zachary Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur
        Lawrence Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Albert Willie Elijah Wayne Randy Vincent Liam Oliver Harry
        Hans Klaus Jürgen Wolfgang Stefan Andreas Matthias Markus Uwe Dieter Günter Günther Horst Manfred Helmut Heinz Werner
        Gerhard Bernd Rainer Ralf Frank Jens Sven Torsten Thorsten Tobias Sebastian Florian Felix Lukas Jonas Leon Karl Kurt
        Fritz Otto Heinrich Friedrich Johannes Jan Lars Holger Martin Philipp Simon Fabian Moritz Niklas Tim Ulrich Volker
        Pierre Jean Jacques Michel André Philippe Alain Bernard Christophe Daniel Nicolas Laurent Frédéric Éric Olivier Pascal
        Thierry Julien Sébastien Guillaume Antoine François Gérard Henri Louis Marcel René Claude Yves Luc Mathieu Hugo Lucas
        Étienne Benoît Jérôme Stéphane Maxime Théo Romain Fabien Cédric Gilles Didier Serge Xavier
        José Juan Carlos Antonio Manuel Francisco Javier Miguel Jesús Pedro Alejandro Rafael Ángel Fernando Luis Pablo Sergio
        Jorge Alberto Álvaro Diego Adrián Raúl Enrique Ramón Vicente Iván Rubén Óscar Andrés Joaquín Santiago Eduardo Víctor
        Roberto Mario Jaime Ignacio Marcos Ricardo Salvador Emilio Julián Tomás Agustín Gonzalo Mateo Felipe
        Иван Сергей Александр Дмитрий Андрей Алексей Михаил Николай Владимир Павел""".split(),
    "f": """
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Sarah Anna Emma Julia Jessica Karen Lisa Nancy Betty Sandra
        Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Laura Cynthia
        Dorothy Amy Kathleen Angela Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Debra Rachel Carolyn
        Janet Maria Heather Diane Olivia Julie Joyce Ruth Lauren Kelly Christina Joan Evelyn Judith Megan Andrea Cheryl
        Hannah Jacqueline Martha Gloria Teresa Ann Anne Sara Madison Frances Kathryn Janice Alice Abigail Sophia Isabella
        Ursula Monika Sabine Petra Renate Helga Karin Brigitte Ingrid Erika Gisela Claudia Susanne Gabriele Birgit Heike
        Martina Anja Katrin Kerstin Silke Ute Angelika Stefanie Katharina Lena Lea Johanna Charlotte Greta Heidi Hildegard
        Elke Anke Tanja Sonja Silvia Ulrike Cornelia Jutta Marion Daniela Franziska Antje Annette Eva Mia
        Marie Isabelle Sophie Nathalie Sylvie Catherine Françoise Monique Martine Christine Valérie Sandrine Véronique Céline
        Stéphanie Chantal Nicole Jeanne Hélène Camille Léa Manon Chloé Inès Aurélie Émilie Élodie Virginie Pauline Mathilde
        Juliette Claire Lucie Agnès Brigitte Corinne Delphine Florence Geneviève Michèle Simone Thérèse Yvonne Amélie
        María Carmen Lucía Ana Isabel Dolores Pilar Josefa Teresa Rosa Cristina Ángeles Antonia Francisca Laura Elena Marta
        Mercedes Concepción Raquel Rocío Beatriz Silvia Patricia Montserrat Nuria Mónica Alicia Sofía Paula Irene Inés
        Verónica Natalia Esther Susana Lorena Yolanda Margarita Gabriela Valentina Julia Andrea Catalina
        Анна Ольга Елена Наталья Татьяна Мария Ирина Светлана Екатерина Юлия""".split(),
}
_GENDER = {name: g for g, names in GIVEN.items() for name in names}

#: With a digit or an @ in them; the group v is what is replaced.
_CODES = re.compile(r"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?\s*[=:]\s*["']?(?P<v>[^\s"']{6,}))
  | (?P<iban>\b[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){3,7}(?:\ ?[A-Z0-9]{1,3})?\b)
  | (?P<accesskey>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_\w{30,}|\bsk-[\w-]{20,}|\beyJ[\w-]+\.[\w-]+\.[\w-]+)
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
  | (?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w))
  | (?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}
              |\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4}
              |(?<!\d[ ])(?:[2-9]\d\d[ ]\d{3}[ ]\d{4}|[6-9]\d\d(?:[ ]\d{3}){2}|[6-9]\d\d(?:[ ]\d\d){3}
                |0[1-9](?:[ .-]?\d\d){4}|0[1-9]\d{8,10}
                |(?=\(?\d(?:[ ()/-]{0,2}\d){8,11}(?!\d))(?:\(0[1-9]\d{0,4}\)[ ]?|0[1-9]\d{1,4}[ /-])\d{3,8}(?:[ -]\d{2,6}){0,2})
              (?![ ]\d))(?!\w))
""", re.VERBOSE)
_SIGN = re.compile("[0-9@=:]")
_TITLED = re.compile(rf"(?:{'|'.join(TITLES)})\b\.? ([^\W\d_]\w*)(?: ([^\W\d_][\w-]*))?")
_NAMED = re.compile(r"(?<![^\W_])([A-ZÀ-ÞА-Я]\w+)(?:-\w+)?(?= ([^\W\d_][\w-]*))")


def mentions(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every entity in order, without overlaps."""
    found, sign = [], _SIGN.search(text)
    while sign:  # codes need one of these characters in their line, and most lines have none
        end = text.find("\n", sign.start()) % (len(text) + 1)
        for m in _CODES.finditer(text, text.rfind("\n", 0, sign.start()) + 1, end):
            found.append((*(m.span("v") if m["v"] else m.span()), m.lastgroup if m.lastgroup != "v" else "secret"))
        sign = _SIGN.search(text, end)
    surnames = set()
    for m in _TITLED.finditer(text):
        gender = TITLES[re.match(r"\w+", m[0])[0]]
        if m.start() and text[m.start() - 1].isalnum() or not m[1][0].isupper():
            continue
        if m[2] and m[2][0].isupper():
            found += [(*m.span(1), f"given-{_GENDER.get(m[1], gender)}"), (*m.span(2), "surname")]
            surnames.add(m[2])
        else:
            found.append((*m.span(1), "surname"))
            surnames.add(m[1])
    for m in _NAMED.finditer(text):
        if m[1] in _GENDER and m[2][0].isupper():
            found += [(*m.span(), f"given-{_GENDER[m[1]]}"), (*m.span(2), "surname")]
            if m[2] not in _GENDER:
                surnames.add(m[2])
    if surnames:
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(surnames)))})\b")
        found += [(*m.span(), "surname") for m in again.finditer(text)]
    out, end = [], 0
    for start, stop, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= end:
            out.append((start, stop, kind))
            end = stop
    return out


def canonical(kind: str, value: str) -> str:
    """One spelling for the spellings of one entity: addresses without case, numbers without separators."""
    if kind == "email":
        return value.lower()
    return re.sub("[ ()./-]", "", value) if kind in ("card", "phone", "ssn", "iban") else value


#: Where addresses that stand in begin, by attempt, and how many first bytes there are: private ones, then reserved
#: ones. A corpus with more addresses than these hold gets private IPv6 addresses for the rest, so every one finds its own.
IP_STARTS = ((10, 1), (240, 15), (240, 15), (240, 15))
#: Letters that may stand in for each other, and syllables that make up names, by script.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω")
SYLLABLES = {
    "latin": ("bcdfghklmnprstvz", "aeiou", {"m": "n", "f": "a", "n": "e", "s": "r"}),
    "cyrillic": ("бвгдзклмнпрстфх", "аеиоу", {"m": "н", "f": "а", "n": "е", "s": "в"}),
    "greek": ("βγδζθκλμνπρστφχ", "αεηιου", {"m": "ς", "f": "α", "n": "ε", "s": "ρ"}),
}


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The ``attempt``-th stand-in for a canonical value."""
    drawn, used = 0, 0

    def draw(n: int) -> int:
        nonlocal drawn, used
        if drawn < 1 << 32:
            block = hmac.new(key, f"{kind}\0{value}\0{attempt}\0{used}".encode(), hashlib.sha256).digest()
            drawn, used = int.from_bytes(block, "big"), used + 1
        drawn, out = divmod(drawn, n)
        return out

    def like(text: str) -> str:
        hexadecimal = re.fullmatch("[0-9a-f]{12,}", text)
        out = []
        for c in text:
            letters = next((a for a in ALPHABETS if c.lower() in a), "")
            if c.isdigit():
                out.append(str(draw(10)))
            elif letters:
                new = letters[draw(6 if hexadecimal else len(letters))]
                out.append(new.upper() if c.isupper() else new)
            else:
                out.append(c)
        return "".join(out)

    if kind == "email":
        name, _, domain = value.partition("@")
        host = hmac.new(key, f"domain\0{domain}".encode(), hashlib.sha256).hexdigest()
        return f"{like(name)}@{'m' + host[:7]}.example.{('com', 'net', 'org')[int(host[8], 16) % 3]}"
    if kind == "ip":
        if attempt < len(IP_STARTS):
            start, n = IP_STARTS[attempt]
            return ".".join([str(start + draw(n)), *(str(draw(256)) for _ in range(3))])
        return "fd" + ":".join([f"{draw(256):02x}", *(f"{draw(65_536):x}" for _ in range(7))])
    if kind == "accesskey":
        return value[:4] + like(value[4:])
    if kind == "iban" or kind == "phone" and value[0] == "+":
        return value[:2] + like(value[2:])
    if kind == "card":
        body = value[0] + like(value[1:-1])
        return body + (str(-luhn(body + "0") % 10) if luhn(value) % 10 == 0 else str(draw(10)))
    if kind == "surname" or kind.startswith("given-"):
        first = value[0].lower()
        script = "cyrillic" if first in ALPHABETS[1] + "йщъыьё" else "greek" if first in ALPHABETS[2] else "latin"
        consonants, vowels, endings = SYLLABLES[script]
        parts = "".join(consonants[draw(len(consonants))] + vowels[draw(len(vowels))] for _ in range(3 + attempt // 4))
        stem = parts[:-1] if kind == "given-f" or kind == "given-n" else parts
        return (stem + endings[kind[-1] if "-" in kind else "s"]).capitalize()
    return like(value)


def luhn(digits: str) -> int:
    """The card number checksum; valid numbers have a multiple of ten."""
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))


def in_format(new: str, old: str, kind: str) -> str:
    """The surrogate of a number with the separators of the spelling that it replaces."""
    if kind not in ("card", "phone", "ssn", "iban"):
        return new
    left = iter(new)
    return "".join(c if c in " ()./-" else next(left) for c in old)


MENTIONS = StructType([StructField("found", ArrayType(StructType([
    StructField("kind", StringType()), StructField("value", StringType())])))])


def _find(batches) -> Iterator[list]:
    for (texts,) in batches:
        yield [[[{"kind": k, "value": v} for k, v in sorted({(k, canonical(k, t[a:b])) for a, b, k in mentions(t)})]
                if t else [] for t in texts.to_pylist()]]


def moved_entities(entities: DataFrame, key: bytes) -> DataFrame | None:
    """Entities (kind, value) whose first surrogate is taken, with the ``attempt`` that is free; None without any."""
    make = F.udf(lambda kind, value, attempt: surrogate(key, kind, value, attempt), StringType(), useArrow=True)
    now = entities.withColumn("attempt", F.lit(0))
    moved = False
    while True:
        given = stored(now.withColumn("new", make("kind", "value", "attempt")), "surrogates")
        shared = given.groupBy("new").agg(F.min(F.struct("attempt", "kind", "value")).alias("holder"),
                                          F.count("new").alias("n")).where("n > 1")
        late = given.join(shared, "new").where(F.struct("attempt", "kind", "value") != F.col("holder"))
        real = given.join(entities.select(F.col("value").alias("new")).distinct(), "new", "left_semi")
        clash = stored(late.select("kind", "value").union(real.select("kind", "value")).distinct(), "clashes")
        if clash.isEmpty():
            return given.where("attempt > 0").select("kind", "value", "attempt") if moved else None
        moved = True
        now = given.drop("new").join(clash.withColumn("next", F.lit(1)), ["kind", "value"], "left").select(
            "kind", "value", (F.col("attempt") + F.coalesce("next", F.lit(0))).alias("attempt"))


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with the new ``safe_text`` and ``replaced``: how many entities of each kind.

    A text without entities comes back unchanged, null stays null. Repeated rows
    and repeated entities get equal surrogates everywhere. Extra columns are carried along.
    """
    found = annotate(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), [F.col("text")], _find,
                     MENTIONS)
    named = stored(found.where(F.size("found") > 0).select("row.id", F.explode("found").alias("e"))
                   .select("id", "e.*"), "mentions")
    moved = moved_entities(named.select("kind", "value").distinct(), key)
    if moved is None:
        inputs, source = [F.col(text_col), F.lit(None).cast("map<string,int>")], docs
    else:
        own = named.join(moved, ["kind", "value"]).groupBy("id").agg(F.map_from_entries(F.collect_set(
            F.struct(F.concat_ws(":", "kind", "value"), "attempt"))).alias("attempts"))
        own = stored(own, "moved")
        source = docs.select(F.struct("*").alias("doc")).join(own, F.col(f"doc.{id_col}").eqNullSafe(F.col("id")), "left")
        inputs = [F.col(f"doc.{text_col}"), F.col("attempts")]

    def rewrite(batches) -> Iterator[list]:
        make = lru_cache(100_000)(surrogate)
        for texts, attempts in batches:
            new, counts = [], []
            for text, later in zip(texts.to_pylist(), attempts.to_pylist()):
                parts, count, end, later = [], {}, 0, dict(later or ())
                for a, b, kind in mentions(text or ""):
                    value = canonical(kind, text[a:b])
                    stand_in = make(key, kind, value, later.get(f"{kind}:{value}", 0))
                    parts += [text[end:a], in_format(stand_in, text[a:b], kind)]
                    count[kind] = count.get(kind, 0) + 1
                    end = b
                new.append("".join([*parts, text[end:]]) if parts else text)
                counts.append(list(count.items()))
            yield [new, counts]

    result = StructType([StructField("safe_text", StringType()),
                         StructField("replaced", MapType(StringType(), LongType()))])
    out = annotate(source, inputs, rewrite, result)
    return out if moved is None else out.select(F.col("row.doc").alias("row"), "safe_text", "replaced")


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret from the session's ``spark.cornerstat.surrogateKey``; without it, a new one for this call."""
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()


def without_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, all columns and rows kept."""
    safe = replace_entities(docs, key, id_col, text_col)
    return safe.select(*[F.col("safe_text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def safe_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets, and what was replaced."""
    safe = replace_entities(read_table(spark, root, "documents").select("doc_id", "text"), surrogate_key(spark))
    return safe.select("row.doc_id", F.col("safe_text").alias("text"), "replaced")
