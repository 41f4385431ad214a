"""Replace personal data in documents by made-up data of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.spans import match_spans, replace_in_texts
from ephysflow.llm.text import UPPER, stored, strings
from ephysflow.sources.tables import read_table

# Forms of address before names, in Latin and Cyrillic script: for women, for men, and those that tell no gender.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа"),
          "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин"),
          "n": ("Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professeur", "Profesor", "доктор", "профессор")}
GIVEN = {
    "f": ("Alma", "Clara", "Dora", "Edith", "Elena", "Greta", "Helga", "Ines", "Julia", "Lena", "Maria", "Nora",
          "Olga", "Paula", "Rosa", "Vera"),
    "m": ("Adam", "Anton", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl",
          "Leon", "Martin", "Oskar", "Viktor"),
    "n": ("Alex", "Charlie", "Dominique", "Kim", "Luca", "Robin", "Sascha", "Toni"),
    "n_cyrillic": ("Валя", "Женя", "Саша", "Шура"),
    "f_cyrillic": ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    "m_cyrillic": ("Антон", "Борис", "Виктор", "Иван", "Олег", "Павел", "Пётр", "Юрий"),
}
SYLLABLES = {"": ("ba", "del", "fi", "gor", "hal", "ken", "lo", "mar", "ne", "ros", "sti", "tal", "ul", "ver", "win",
                  "zan"),
             "_cyrillic": ("бар", "вел", "гор", "дан", "жел", "зор", "кам", "лес", "мар", "нов", "пол", "рог", "сол",
                           "тар", "фед", "чер")}
# After so many attempts, a number's format counts as crowded.
CROWDED = 4
# Documents are marked in so many numbers of 64 bits, which go to all tasks.
MARKS = 1 << 18
# A name ends in a letter, and without the 's of its genitive.
WORD = r"\p{Lu}[\p{L}'-]*\p{L}(?<!'s)"
# Words with a capital letter that often follow a name but aren't part of it.
CALENDAR = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "January", "February", "March", "April", "May",
            "June", "July", "August", "September", "October", "November", "December", "Montag", "Dienstag", "Mittwoch",
            "Donnerstag", "Freitag", "Samstag", "Sonntag", "Januar", "Februar", "März", "Mai", "Juni", "Juli", "Oktober", "Dezember")


def one_of(words: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(words)})"


ANY_TITLE = one_of(tuple(t for titles in TITLES.values() for t in titles))
TITLED = rf"(?<!\p{{L}})(?:{ANY_TITLE}\.?\x20)+"
PERSON = rf"{TITLED}(?!{ANY_TITLE}\.?\x20){WORD}(?:\x20(?!{one_of(CALENDAR)}(?!\p{{L}})){WORD})?"
# Repetitions that give nothing back (++) take no more room for a long text than for a short one.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    # Card numbers begin with 2 to 6.
    "card": r"(?<![0-9A-Za-z]|[0-9]-)(?=[2-6])(?:[0-9]{4}[\x20-]?){3}[0-9]{1,7}(?![0-9A-Za-z]|-[0-9])",
    # Groups of three digits between points are one large number.
    "phone": r"(?<![0-9A-Za-z.+]|[0-9]-)(?![0-9]{1,3}(?:\.[0-9]{3})++(?![0-9A-Za-z]))(?:\+[0-9]{1,3}[\x20.-]?)?"
             r"(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z]|-[0-9])",
}


def keyed(key: str, *parts: Column) -> Column:
    """A hash of ``parts`` that can't be foretold without ``key``, as a non-negative long."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def pick(values: tuple[str, ...], number: Column) -> Column:
    return F.element_at(strings(list(values)), (F.pmod(number, F.lit(len(values))) + 1).cast("int"))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """Made-up data of the same kind and format as ``value``, the same for the same key and attempt.

    Numbers and addresses keep their length and punctuation: digits become
    digits, letters letters of the same case.  An ip's numbers stay below 256,
    and the domain of an email becomes ``example.com``.  Given names keep gender
    and script, family names their script.

    Later attempts draw from more: emails get a subdomain, names more syllables,
    and numbers whose format is crowded more digits.
    """
    def redrawn(text: Column) -> Column:
        """Each letter and digit replaced by one of its kind."""
        def characters(number: Column) -> Column:
            return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
                c.rlike("[0-9]"), F.pmod(F.xxhash64(number, i), F.lit(10)).cast("string"))
                .when(c.rlike("[a-z]"), pick(tuple(UPPER.lower()), F.xxhash64(number, i)))
                .when(c.rlike("[A-Z]"), pick(tuple(UPPER), F.xxhash64(number, i))).otherwise(c)), "")

        # As an element of an array, the keyed number is worked out once and not for each character.
        return F.get(F.transform(F.array(keyed(key, kind, value, attempt)), characters), 0)

    number = keyed(key, kind, value, attempt)
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.pmod(keyed(key, value, attempt, i), F.lit(254)) + 1).cast("string")), ".")

    def syllables_of(script: str) -> Column:
        """Three syllables, and three more with each attempt, up to all 60 bits of the number."""
        return F.concat(*(F.when(attempt >= i // 3, pick(SYLLABLES[script], F.shiftright(number, 4 * i))).otherwise("")
                          for i in range(15)))

    subdomain = F.when(attempt > 0, F.concat(syllables_of(""), F.lit("."))).otherwise("")
    choices = F.when(kind == "email", F.concat(redrawn(F.substring_index(value, "@", 1)), F.lit("@"), subdomain,
                                               F.lit("example.com")))
    choices = choices.when(kind == "ip", address)
    for script in SYLLABLES:
        family = F.initcap(syllables_of(script))
        choices = choices.when(kind == f"family{script}", family)
        for gender in TITLES:
            # A taken given name gets a second one.
            given = F.concat(pick(GIVEN[gender + script], number), F.when(attempt > 0, F.concat(
                F.lit("-"), family)).otherwise(""))
            choices = choices.when(kind == f"given_{gender}{script}", given)
    more = F.when(attempt >= CROWDED, F.lpad(F.pmod(number, F.lit(10**9)).cast("string"), 9, "0")).otherwise("")
    return choices.otherwise(F.concat(redrawn(value), more))


def checks_out(number: Column) -> Column:
    """Whether the last digit of a card number fits the others, as it does for one number in ten by chance."""
    doubled = F.transform(F.reverse(F.regexp_extract_all(number, F.lit("[0-9]"), F.lit(0))),
                          lambda digit, i: digit.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def name_parts(person: Column) -> Column:
    """The given name, if there is one, and the family name in a match of ``PERSON``, as pieces of their own."""
    name = F.regexp_replace(person.text, f"^{TITLED}", "")
    words = F.split(name, " ")
    script = F.when(person.text.rlike(r"\p{IsCyrillic}"), "_cyrillic").otherwise("")

    def titled(gender: str) -> Column:
        return person.text.rlike(rf"(?:^|\x20){one_of(TITLES[gender])}\.?\x20")

    gender = F.when(titled("f"), "f").when(titled("m"), "m").otherwise("n")
    family = F.struct((person.end - F.length(F.element_at(words, -1))).alias("start"), person.end.alias("end"),
                      F.concat(F.lit("family"), script).alias("kind"), F.element_at(words, -1).alias("value"))
    first = person.end - F.length(name)
    given = F.struct(first.alias("start"), (first + F.length(F.get(words, 0))).alias("end"),
                     F.concat(F.lit("given_"), gender, script).alias("kind"), F.get(words, 0).alias("value"))
    return F.when(F.size(words) == 2, F.array(given, family)).otherwise(F.array(family))


def mentions(text: Column, names: Column) -> Column:
    """Where ``text`` has one of ``names`` again as a whole word, of the kind that the name had first."""
    # Of two names that begin alike, the longer is tried first.
    known = F.array_join(F.sort_array(F.array_distinct(names["value"]), asc=False), "|")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?=\p{Lu})(?:"), known, F.lit(r")(?!\p{L})"))
    again = F.filter(match_spans(text, pattern), lambda s: ~F.array_contains(names["start"], s.start))
    return F.when(F.size(names) > 0, F.transform(again, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"),
        F.get(names["kind"], F.array_position(names["value"], s.text).cast("int") - 1).alias("kind"),
        s.text.alias("value")))).otherwise(F.array())


def personal_data(documents: DataFrame) -> DataFrame:
    """Every piece of personal data: row_key (a hash of id and text), start, end, kind and value.

    The names after a form of address are pieces of their own, so that a family
    name is the same person's with or without a given name.  Where a document
    repeats such a name without a form of address, it is found too.
    """
    def of_kind(kind: str) -> Column:
        matches = match_spans(F.col("text"), PATTERNS[kind])
        if kind == "card":
            matches = F.filter(matches, lambda s: checks_out(s.text))
        return F.transform(matches, lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind"),
            (F.lower(s.text) if kind == "email" else s.text).alias("value")))

    names = F.flatten(F.transform(match_spans(F.col("text"), PERSON), name_parts))
    return (documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
            .select("row_key", "text", names.alias("names"))
            .select("row_key", F.explode(F.concat(*map(of_kind, PATTERNS), F.col("names"), mentions(
                F.col("text"), F.col("names")))).alias("s"))
            .select("row_key", "s.*").distinct())


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each (kind, value), none used twice and none a real value.

    All values draw at once.  Where several drew the same, the first keeps it,
    and only the others draw again, until all differ.
    """
    taken = values.select("kind", F.col("value").alias("surrogate"))
    done, rest, attempt = None, values, 0
    while True:
        drawn = rest.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        kept = stored(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate"),
                      "surrogates")
        done = kept if done is None else done.union(kept)
        rest = stored(rest.join(kept, ["kind", "value"], "left_anti"), "still-equal")
        if rest.isEmpty():
            return done
        taken, attempt = taken.union(kept.select("kind", "surrogate")), attempt + 1


def split_by_keys(documents: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``documents`` in two parts: all whose row_key is in ``keys`` with a few others, and the rest.

    Each key sets one of a fixed number of bits, so what is sent to the tasks
    stays small for any number of documents.  A document is in the first part
    by chance if it shares its bit with a key.
    """
    def place(key: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(key, 6), F.lit(MARKS)), F.pmod(key, F.lit(64)).cast("int")

    number, bit = place(F.col("row_key"))
    marks = keys.groupBy(number.alias("number")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    number, bit = place(F.xxhash64("d.doc_id", "d.text"))
    marked = F.coalesce(F.getbit("m.bits", bit), F.lit(0)) == 1
    both = documents.alias("d").join(F.broadcast(marks).alias("m"), number == F.col("m.number"), "left")
    return both.where(marked).select("d.*"), both.where(~marked).select("d.*")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with every piece of personal data replaced by a surrogate.

    Emails, ip addresses, card and phone numbers, and names after a form of
    address are replaced, the latter wherever their document repeats them.  One
    value has the same surrogate in all documents, and two values never share one.  ``key`` is a secret: without it, surrogates
    can't be traced back by trying values.

    Every row and column stays, and a null text stays null.
    """
    found = stored(personal_data(documents), "personal-data")
    surrogates = distinct_surrogates(found.select("kind", "value").distinct(), key)
    spans = (found.join(surrogates, ["kind", "value"])
             # Of two that begin at one place, the longer comes first and replaces both.
             .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct(
                 "start", (-F.col("end")).alias("order"), "end", F.col("surrogate").alias("new")))).alias("spans")))
    # Only texts to change are shuffled to meet their spans.
    private, others = split_by_keys(documents, found)
    return replace_in_texts(private, spans).union(others)


def private_documents(spark: SparkSession, root: str, key: str = "documents") -> DataFrame:
    """All documents with personal data replaced by surrogates; production runs give their own key."""
    return replace_personal_data(read_table(spark, root, "documents"), key)
