"""A small table of labelled lines to learn the look of personal data and secrets from.

Every name, address, number and key below is made up. ``<kind text>`` marks a span;
everything else is ordinary text, much of it with numbers that identify nobody.
"""

from __future__ import annotations

import re

LINES = """
Write to <email ana.lopez@post.example> before Friday.
Contact: <email j.smith42@mail.example.org>
Schreiben Sie an <email k_meier@firma.example.com>, danke.
Envoyez tout à <email claire-d@courrier.example> demain matin
su correo es <email pedro.9@correo.example.net>.
the host <ip 10.20.30.40> did not answer
Blocked <ip 192.0.2.17> after five tries, then <ip 198.51.100.200>.
Server steht unter <ip 203.0.113.9> bereit
connexion depuis <ip 172.16.254.1> refusée!
ping <ip 8.26.56.126> desde la oficina
Card <card 4929123456789012> was charged twice
my number is <card 5500005555555559>, please check
Karte <card 4111 1111 1111 1234> gesperrt
payé avec <card 6011-0009-9013-9424> hier soir.
la tarjeta <card 3566111111111113> no funciona
paid by <card 4539578763621486>!! again
Bitte <card 9001234567890128> prüfen ***
the digits <card 7312849506172839> were read aloud
<card 1849375620194837> and <card 8265017394825160> stand on the list
Call <phone +1 (555) 010-7788> after noon.
tel. <phone +44 20 7946 0958>
Rufen Sie <phone +49 30 901820> an, bitte.
appelez le <phone +33 1 70 18 99 00> ce soir
mi teléfono: <phone +34 912 345 678>.
reach me at <phone +1 (555) 013-2299>, room 12
password: <secret hunter2Blue99x>
the password is <secret Tr0ub4dor3xyz7> until Monday
api_key = <secret "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c">
API_KEY=<secret 7d3f9a1c5e8b2d4f6a0c9e7b3d5f1a8c6e4b2d0f>
token = <secret "3fa9c1e07b52d48690ab3cde71f2485960dbe7a1">
token = <secret "b07e5d1c3a9f28460bce17d95f3a6248e0cd71b9"> is set in the file
le token = <secret "5e1f90ab27cd3486e5f7a1b9c02d3e4f6587a9b0"> reste valable
der Schlüssel lautet <secret "e4d909c290d0fb1ca068ffaddf22cbd0a1b2c3d4"> seit gestern
clave secreta <secret 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567>. No compartir
TOKEN = <secret "C91D7E5F3A2B4860DCBA19E8F7362514A0B9C8D7">!! SHOUTED
secret: <secret sk9aB3xQ7mL2pR8vT5wY1zN4cD6f>
Authorization: Bearer <secret eyJ0a1b2c3d4e5f6g7h8i9j0k1l2m3n4o5p6q7r8s9>
access key <secret AK7QX2M9B4T1Z8L5W3N6> and <secret u8Jd72kLs0Qp4Xz91mVb35Nc6Tr8Yw2Ga7He>
| token = | <secret "6b86b273ff34fce19d6b804eff5a3f5747ada4ea"> | row |
key <secret "f1d2d2f924e986ac86fdf7b36c94bcdf32beec15">### copied by mistake
The meeting is at 10:30 in room 204, on 12 May 2021.
Sales rose by 3.5% to 1,250,000 in 2019.
Chapter 12 begins on page 345 of the 2nd edition.
Version 2.10.4 was released on 2023-11-05.
See ISBN 978-3-16-148410-0 in the library.
Order 48213077 contains 3 items (size 42).
Die Strecke ist 12,5 km lang und kostet 9,90 Euro.
En 1998, la ville comptait 45 000 habitants.
La temperatura bajó a -5 grados el 3 de enero.
The A380 flew from gate B12 at 23:55.
Add 200 g of flour, 2 eggs and 1/2 cup of milk.
He scored 21, 15 and 30 points in games 1-3.
Questions? Answers! (None so far.)
A plain sentence without any numbers, as most are.
Ein ganz gewöhnlicher Satz ohne Zahlen, wie die meisten.
Une phrase tout à fait ordinaire, sans aucun chiffre.
Una frase normal y corriente, sin ningún número.
COPYRIGHT 2020-2024. ALL RIGHTS RESERVED.
*** SALE!!! ### buy now $$$ 50% off %%% &&&
supercalifragilisticexpialidocious is a very long word indeed
Donaudampfschifffahrtsgesellschaft und Rechtsschutzversicherungen
well-known, state-of-the-art and up-to-date (more or less)
https://news.example/2021/05/12/story-of-the-day.html
www.shop.example/item?id=12345
x = y + 2; return (a[3] - b) * 10
Tickets 100200300 and 400500600 are closed.
It began in 1914... and ended in 1918.
1. First item  2. Second item  3. Third item
"""

_MARK = re.compile(r"<(email|ip|card|phone|secret) ([^>]*)>")


def labelled_rows(kinds: tuple[str, ...]) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Each line with its spans: start, number of the kind in ``kinds``, end."""
    rows = []
    for line in LINES.strip().split("\n"):
        text, spans, at = "", [], 0
        for mark in _MARK.finditer(line):
            text += line[at:mark.start()]
            spans.append((len(text), kinds.index(mark[1]), len(text) + len(mark[2])))
            text, at = text + mark[2], mark.end()
        rows.append((text + line[at:], spans))
    return rows
