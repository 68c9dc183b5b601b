"""Month and weekday names in the corpus languages, in the form produced by `normalize_date_text`."""

from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin and Arabic letter ranges, for use inside a regex character class.
LETTERS = "a-zء-ي"
# January to December.
MONTH_NAMES = {
    "en": "january february march april may june july august september october november december",
    "fr": "janvier fevrier mars avril mai juin juillet aout septembre octobre novembre decembre",
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "pt": "janeiro fevereiro marco abril maio junho julho agosto setembro outubro novembro dezembro",
    "ar": "يناير فبراير مارس ابريل مايو يونيو يوليو اغسطس سبتمبر اكتوبر نوفمبر ديسمبر",
}
# Prefixes for Monday to Sunday. All Arabic weekday names start with the definite article.
WEEKDAY_PREFIXES = {
    "en": "mon tue wed thu fri sat sun",
    "fr": "lun mar mer jeu ven sam dim",
    "es": "lun mar mie jue vie sab dom",
    "pt": "seg ter qua qui sex sab dom",
    "ar": "ال",
}
# Translation table for accented letters, alef variants and Arabic-Indic digits.
_TRANSLATE_FROM = "áàâãçéêíóôúû" + "آأإ" + "".join(map(chr, range(0x0660, 0x066A)))
_TRANSLATE_TO = "aaaaceeioouu" + "ااا" + "0123456789"


def normalize_date_text(text: Column) -> Column:
    """Lowercase a date string, strip its accents and convert Arabic-Indic digits to ASCII."""
    return F.translate(F.lower(text), _TRANSLATE_FROM, _TRANSLATE_TO)


def build_month_lookup() -> dict[str, int]:
    """Map month names and their unambiguous three- and four-letter prefixes to month numbers."""
    months_by_alias = defaultdict(set)
    for names in MONTH_NAMES.values():
        for month, name in enumerate(names.split(), start=1):
            for alias in (name, name[:3], name[:4]):
                months_by_alias[alias].add(month)
    return {
        alias: months.pop()
        for alias, months in months_by_alias.items()
        if len(months) == 1
    }
