"""Finding licence texts with a generalised suffix automaton.

The automaton holds the words of all known licence phrases and notices. Reading a
text word by word gives its matching statistics: at each place, the longest stretch
ending there that also stands in a licence. Long matches that follow one another in
the same paragraph of a notice are chained into spans, and a notice counts as present
when enough words of one of its paragraphs are covered.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import packed, read_table, unpacked

#: Names of licences and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words of the standard notices, one paragraph a line.
NOTICES = {
    "mit": """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software
""",
    "apache": """
licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied see the license for the specific language governing permissions and limitations under the license
""",
    "gpl": """
this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details
you should have received a copy of the gnu general public license along with this program if not see https www gnu org licenses
""",
    "lgpl": """
this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
this library is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu lesser general public license for more details
you should have received a copy of the gnu lesser general public license along with this library if not see https www gnu org licenses
""",
    "agpl": """
this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu affero general public license for more details
you should have received a copy of the gnu affero general public license along with this program if not see https www gnu org licenses
""",
    "isc": """
permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software
""",
    "unlicense": """
this is free and unencumbered software released into the public domain
anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means
""",
    "bsd": """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission
this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage
""",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "cc-by": "this work is licensed under the creative commons attribution 4 0 international license",
    "cc-by-sa": "this work is licensed under the creative commons attribution sharealike 4 0 international license",
    "cc-by-nc": "this work is licensed under the creative commons attribution noncommercial 4 0 international license",
    "cc-by-nd": "this work is licensed under the creative commons attribution noderivatives 4 0 international license",
    "cc-by-nc-sa": "this work is licensed under the creative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nc-nd": "this work is licensed under the creative commons attribution noncommercial noderivatives 4 0 international license",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
}
#: Words of a match worth chaining, words that may lie between two of them, and the share of a notice's paragraph that must be covered.
LONG, GAP, COVERED = 5, 12, 0.5
#: ASCII letters in lower case and digits stay, all other ASCII becomes a space; bytes above 127 belong to words.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
RESULT = """n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,
            spans array<struct<label:string,first_word:long,n_words:long,n_covered:long>>"""


class LicenceAutomaton:
    """Suffix automaton of several word sequences.

    ``ends[state]`` maps each paragraph (label, number) that holds the state's longest stretch to the place where it first ends.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        paragraphs = {(label, k): p.encode().split() for label, t in notices.items() for k, p in enumerate(t.strip().splitlines())}
        texts = [*(t.encode().split() for t in phrases), *paragraphs.values()]
        for words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = frozenset(w for t in texts for w in t)
        self.ends: list[dict[tuple[str, int], int]] = [{} for _ in self.next]
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        self.lengths = {paragraph: len(words) for paragraph, words in paragraphs.items()}
        for paragraph, words in paragraphs.items():
            state = 0
            for place, word in enumerate(words):
                state = self.next[state][word]
                at = state
                while at > 0 and paragraph not in self.ends[at]:
                    self.ends[at][paragraph] = place
                    at = self.link[at]
        for text, label in phrases.items():
            state = 0
            for word in text.encode().split():
                state = self.next[state][word]
            self.phrases[state] += ((len(text.split()), label),)
        # A state inherits the phrases that end its shorter suffixes; links lead to shorter states.
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__):
            self.phrases[state] += self.phrases[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after the state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.size[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[new] = target if self.size[target] == self.size[last] + 1 else self._split(last, word, target)
        return new

    def _state(self, following: dict[bytes, int], size: int, link: int = 0) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, target: int) -> int:
        """Give the shorter stretches of ``target`` a state of their own."""
        short = self._state(dict(self.next[target]), self.size[last] + 1, self.link[target])
        self.link[target] = short
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases (start, label) and long matches (end, length, state) of a word sequence."""
        found, long = [], []
        state = length = 0
        for place, word in enumerate(words):
            if word not in self.words:
                if length >= LONG:
                    long.append((place, length, state))
                state = length = 0
                continue
            if word not in self.next[state]:
                if length >= LONG:
                    long.append((place, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found += [(place + 1 - size, label) for size, label in self.phrases[state] if length >= size]
        if length >= LONG:
            long.append((len(words), length, state))
        return found, long

    def spans(self, matches: list[tuple[int, int, int]]) -> tuple[list[dict], float]:
        """Chain matches that follow one another in the text and in the same paragraph; also the largest covered share of a paragraph."""
        spans, chains = [], {}
        for end, length, state in matches:
            for paragraph, place in self.ends[state].items():
                chain = chains.get(paragraph)
                if chain and end - length - chain["end"] <= GAP and place > chain["place"]:
                    fresh = min(length, end - chain["end"], place - chain["place"])
                else:
                    chain = chains[paragraph] = {"label": paragraph[0], "size": self.lengths[paragraph], "first_word": end - length, "n_covered": 0}
                    spans.append(chain)
                    fresh = length
                chain.update(end=end, place=place, n_words=end - chain["first_word"], n_covered=chain["n_covered"] + fresh)
        spans = _best_covered([s for s in spans if s["n_covered"] >= COVERED * s["size"]])
        share = max((s["n_covered"] / s["size"] for s in spans), default=0.0)
        return [{k: s[k] for k in ("label", "first_word", "n_words", "n_covered")} for s in spans], share


def _best_covered(spans: list[dict]) -> list[dict]:
    """The spans without those whose words mostly stand in a span of another licence that is nearer to its notice.

    Related notices differ in a word or two. The nearer one has fewer words left over, in the text and in the notice.
    """
    kept: list[dict] = []
    left_over = lambda s: s["n_words"] + s["size"] - 2 * s["n_covered"]
    for span in sorted(spans, key=lambda s: (left_over(s), -s["n_covered"])):
        shared = lambda other: min(span["end"], other["end"]) - max(span["first_word"], other["first_word"])
        if not any(other["label"] != span["label"] and left_over(other) < left_over(span) and shared(other) > span["n_words"] / 2 for other in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: (s["first_word"], s["label"]))


def scan_text(text: str | None, automaton: LicenceAutomaton) -> dict:
    words = (text or "").encode().translate(TO_WORDS).split()
    found, matches = automaton.read(words)
    spans, share = automaton.spans(matches)
    base = {label for _, label in found}
    starts = [start for start, _ in found]
    return {
        "n_words": len(words), "n_base": len(found), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {s["label"] for s in spans})),
        "score": 1.0 if base else share, "spans": spans}


def licence_scan(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """A struct that says which licences a text names or quotes, and where.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
    case. ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the smallest and
    largest of their starts; ``labels`` adds the notices of which at least half of a
    paragraph stands in the text, described by ``spans``; of related notices that differ in a word or two, the nearest
    one counts. ``score`` is 1 for a named licence, else the
    largest covered share of such a paragraph. Null and empty texts have no words and no labels.
    """
    @F.pandas_udf(RESULT)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        automaton = LicenceAutomaton(phrases, notices)
        rows = pd.DataFrame([scan_text(t, automaton) for t in texts], columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})
    return of_batch(text)


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the fields of :func:`licence_scan` to every row; they replace input columns of the same name."""
    scanned = packed(docs, found=licence_scan(F.col(text_col))).select("row", "found.*")
    return unpacked(scanned, *scanned.columns[1:])


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
