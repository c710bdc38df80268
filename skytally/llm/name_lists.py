"""Names, titles and alphabets used to detect personal names and generate surrogates."""

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Maria Marie Mary Monika Olivia Patricia Petra Priya
        Sabine Sarah Sofia Sophie Susan Ursula
    """,
    ("Latin", "male"): """
        Ahmed Alejandro Andreas Antonio Carlos Charles Daniel David Diego François George Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Nicolas Paul Peter Philippe
        Rahul Richard Robert Stefan Thomas William Wolfgang
    """,
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Χριστίνα",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics. A capitalised word that follows one is treated as a surname.
TITLES = (
    "Dr Frau Herr Madame Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Surname suffixes that indicate gender.
SURNAME_ENDINGS = (
    "ev eva ov ova ska ski ев ева ин ина ов ова ская ский ας ης ος ου".split()
)


def _char_range(first: str, length: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(length))


# Replacement alphabets by character class. A lowercased character uses the first class that it matches.
ALPHABETS = {
    r"\p{Nd}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHebrew}": _char_range("א", 10),
    r"\p{IsArabic}": _char_range("ت", 17),
    r"\p{IsDevanagari}": _char_range("क", 20),
    r"\p{IsThai}": _char_range("ก", 30),
    r"\p{IsHiragana}": _char_range("か", 24),
    r"\p{IsKatakana}": _char_range("カ", 24),
    r"\p{IsHan}": _char_range("一", 64),
    r"\p{IsHangul}": _char_range("가", 64),
    r"\p{L}": "bcdfghklmnprstvz",
}
