"""Parse job titles into a seniority level and a normalized role name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobatlas.functions.text import MISSING, fold

# Keywords for each seniority level, highest first. These are excluded from the role name.
SENIORITY = {
    "principal": ("principal", "distinguished"),
    "staff": ("staff",),
    "lead": ("lead", "ведущий"),
    "senior": ("senior", "sr", "snr", "старший"),
    "junior": ("junior", "jr", "jnr", "graduate", "младший"),
    "trainee": ("trainee", "intern", "apprentice", "praktikant", "stagiaire"),
}

# Stop words: job grades, employment terms and connectives.
FILLER_WORDS = (
    "i ii iii iv freelance remote hybrid urgent of the and de des du en und".split()
)

# Maps each canonical English term to its abbreviations and unaccented translations.
SPELLING_VARIANTS = {
    "administrator": ("admin", "administrateur", "administrador", "администратор"),
    "analyst": ("analyste", "analista", "analytiker", "аналитик", "アナリスト"),
    "architect": ("architecte", "architekt", "arquitecto", "архитектор"),
    "business intelligence": ("bi",),
    "data": ("daten", "donnees", "datos", "dados", "данных", "データ"),
    "database administrator": ("dba",),
    "developer": ("dev", "developpeur", "entwickler", "desarrollador", "разработчик"),
    "engineer": (
        "eng",
        "engr",
        "ingenieur",
        "ingeniero",
        "engenheiro",
        "инженер",
        "エンジニア",
    ),
    "machine learning": ("ml",),
    "manager": ("mgr", "менеджер"),
    "quality assurance": ("qa",),
    "scientist": ("scientifique", "wissenschaftler", "cientifico", "サイエンティスト"),
    "site reliability engineer": ("sre",),
    "software engineer": ("swe",),
}

# Occupation nouns, used to identify the title segment that contains the role.
ROLE_NOUNS = """accountant administrator agent analyst architect assistant consultant coordinator designer developer
    director engineer manager marketer officer owner programmer recruiter representative researcher scientist
    specialist technician tester writer""".split()

# Title segment delimiters. Text in brackets or after 'at' or 'for' also forms its own segment.
_SEGMENT_BREAK = r"[|()\[\]]| [-–—] |(?=,)|@| (?:at|for|fur|pour|para) "
# Split words on anything but a letter, digit, + or #, and after 'data' in German and Japanese compounds.
_WORD_BREAK = r"[^\p{L}\p{M}\p{N}+#]+|(?<=daten(?!bank)|データ(?!ベース))"


def seniority(title: Column) -> Column:
    """Return the highest seniority level in a title, or null if there is none."""
    words = F.split(fold(title), _WORD_BREAK)
    levels = (
        F.when(F.arrays_overlap(words, F.lit(list(keywords))), level)
        for level, keywords in SENIORITY.items()
    )
    return F.coalesce(*levels)


def role_name(title: Column) -> Column:
    """The role in plain English words: 'Sr. ML Engineer II, Ads' gives 'machine learning engineer'; '' if none.

    It is the first segment with a role noun, wherever that stands, or else the first with any telling word.
    A bare noun takes the field that follows it after a comma, as in 'Engineer, Machine Learning'.
    """
    stop_words = [
        *FILLER_WORDS,
        *(word for words in SENIORITY.values() for word in words),
        MISSING,
        "",
    ]
    pairs = ",".join(
        f"{variant}:{word}"
        for word, variants in SPELLING_VARIANTS.items()
        for variant in variants
    )
    synonyms = F.str_to_map(F.lit(pairs))
    nouns = F.lit(ROLE_NOUNS)

    def parse_segment(segment: Column) -> Column:
        words = F.array_except(F.split(segment, _WORD_BREAK), F.lit(stop_words))
        text = F.array_join(
            F.transform(
                words, lambda word: F.coalesce(F.try_element_at(synonyms, word), word)
            ),
            " ",
        )
        return F.struct(
            text.alias("text"), segment.startswith(",").alias("follows_comma")
        )

    def select_role(segments: Column) -> Column:
        has_noun = F.transform(
            segments["text"], lambda text: F.arrays_overlap(F.split(text, " "), nouns)
        )
        index = F.greatest(F.array_position(has_noun, True).cast("int") - 1, F.lit(0))
        role = F.get(segments, index)["text"]
        following = F.get(segments, index + 1)
        return F.concat_ws(
            " ",
            F.when(
                role.isin(ROLE_NOUNS) & following["follows_comma"], following["text"]
            ),
            role,
        )

    segments = F.filter(
        F.transform(F.split(fold(title), _SEGMENT_BREAK), parse_segment),
        lambda seg: seg["text"] != "",
    )
    return F.transform(F.array(segments), select_role)[0]
