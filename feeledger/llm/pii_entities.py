"""Regex patterns (Java syntax), given names and titles used to detect PII."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): """
        Alice Amanda Amelia Anna Barbara Carmen Carol Charlotte Chloé Claire Elizabeth Emily Emma
        Fatima Giulia Helga Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa
        Lucía Margaret Maria Marie Mary María Monika Nancy Olivia Patricia Priya Sabine Sandra
        Sarah Sofia Sophie Susan Ursula""",
    ("latin", "male"): """
        Ahmed Alejandro Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David
        François George Giuseppe Hans Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus
        Luis Matthew Michael Miguel Mohammed Omar Paul Peter Pierre Rahul Richard Robert Stefan
        Steven Thomas William Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης Χρήστος",
}

TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Miss",
    "Mme",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
)

# Surname suffixes that indicate gender. Surrogates preserve them.
GENDERED_ENDING = "(?<=..)(?:ov[aá]?|eva?|sk[aiy]|[оеё]ва?|ина?|ая|[иы]й|[οηα]ς|ου)$"

# Each character is replaced with one from the same group, so surrogates preserve the script.
CHARACTER_GROUPS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# All quantifiers are bounded to prevent catastrophic backtracking. The first matching pattern
# takes precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
}

_TITLE = "|".join(TITLES)
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_NAME_PART = r"\p{Lu}(?:\p{Ll}{0,20}['’-]?\p{Lu})?\p{Ll}{1,30}"

PERSON_PATTERN = (
    r"(?=\p{Lu}\p{L}{1,20}+\.? \p{Lu})"
    rf"(?:(?:(?:{_TITLE})\.? ){{1,3}}(?:{_NAME_PART} )?|(?:(?:{_GIVEN}) ){{1,3}}){_NAME_PART}"
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
