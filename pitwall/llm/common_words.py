"""Very common words of the languages that the text operators know."""

#: Function words by language code.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on are with as be this by from or at an not have you his they".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er".split(),
    "fr": "le de un la et les des en du une que est pour qui dans par sur au il ne pas ce aux avec son".split(),
    "es": "de la que el en y los se del las un por con no una su para es al lo como más pero sus le".split(),
}
