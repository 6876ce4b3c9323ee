"""Strings that show how secrets and ordinary long strings look, the same in every run.

Secrets are random strings over the alphabets that keys and tokens use. Ordinary ones
are words put together as in identifiers, paths and addresses, numbers and dates, and
rulers. None come from the texts to scan: what those hold must not change what is found.
"""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase, digits

ALPHABETS = [
    digits + "abcdef", digits + "ABCDEF", digits + ascii_lowercase, digits + ascii_uppercase,
    digits + ascii_lowercase + ascii_uppercase, digits + ascii_lowercase + ascii_uppercase + "+/",
    digits + ascii_lowercase + ascii_uppercase + "-_",
]
# Common words of English, German, French and Spanish texts and of program code, without accents.
WORDS = """
the of and to in that is was for with as his on be at by had not are but from or have an they which one you were all
her she there would their we him been has when who will no more if out so up said what its about than into them can
only other time new some could these two may first then do any like my now over such our man me even most made after
also did many before must through back years where much your way well down should because each just those people too
little state good very make world still see own men work long get here between both life being under never day same
another know while last might us great old year off come since against go came right used take three account user
admin index value total count file path name table column field string number array object class method function
module package import export return default config setting server client request response header status error message
event handler manager factory service controller repository container image version release build test example sample
data model view template style script resource content document report summary project download upload update delete
create insert select group order item product customer address email phone payment invoice session window button
layout background application framework library directory configuration environment development production
international organization government information communication administration der die und den von mit sich des auf
ist im dem nicht ein eine als auch es werden aus er hat dass sie nach wird bei einer um am sind noch wie einem einen
zum war haben nur oder aber vor zur bis mehr durch sein wurde sei prozent hatte kann gegen vom schon wenn habe seine
mark ihre dann unter wir soll ich eines jahr zwei jahren diese dieser wieder keine uhr seiner worden zwischen immer
geschwindigkeit verantwortung gesellschaft wissenschaft entwicklung einrichtung le la les et en un du une que est pour
qui dans par plus pas au sur ne se ce il sont avec ont aux mais comme ou si leur nous elle cette deux tout fait aussi
entre sans bien temps peut toujours encore gouvernement environnement recherche el los las del por con una para su al
como pero sus ya este porque esta cuando muy sin sobre hasta hay donde quien desde todo nos durante todos uno ni
contra otros ese eso ante ellos desarrollo universidad responsabilidad conocimiento gobierno
""".split()
RULERS = [c * 20 for c in digits + ascii_lowercase + ascii_uppercase + "+/_=-"]
SEQUENCES = [ascii_lowercase, ascii_uppercase, digits * 2]


def random_strings(alphabet: str, n: int = 2000, size: int = 40, seed: int = 1) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choices(alphabet, k=size)) for _ in range(n)]


def ordinary_strings(n: int = 10_000, seed: int = 1) -> list[str]:
    """``n`` identifiers, paths and numbers, and some rulers and alphabets."""
    source = random.Random(seed)

    def number() -> str:
        return str(source.choice([source.randrange(100), source.randrange(1900, 2100), source.randrange(10**6)]))

    def composed() -> str:
        words = source.choices(WORDS, k=source.randint(3, 6))
        if source.random() < 0.35:
            words.insert(source.randint(1, len(words)), number())
        capitals = [w.capitalize() for w in words]
        return source.choice([
            "".join(words), "".join(words), "_".join(words), "-".join(words), "/".join(words), "_".join(words).upper(),
            "".join(capitals), words[0] + "".join(capitals[1:]),
            "".join(source.choices(digits, k=source.randint(16, 24))), source.choice("-/_=").join(number() for _ in range(5)),
        ])

    return [composed() for _ in range(n)] + (RULERS + SEQUENCES) * 20
