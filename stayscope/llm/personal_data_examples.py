"""A small labelled table to train the finder of personal data on.

Every person, address, number and secret here is made up. Labelled spans stand
in double brackets behind their kind: ``[[phone:020 5550 1234]]``.
"""

EXAMPLES = """
Please call [[phone:(020) 5550 1234]] before noon.
My number is [[phone:020 5550 1234]], ask for the manager.
phone: [[phone:555-0142]]
Tel. [[phone:0555 010 4477]] or write to us.
Reach the desk at [[phone:(212) 555-0188]].
Mobile [[phone:555.010.2233]], evenings only.
Call me on [[phone:(415) 555-0199]] tomorrow.
fax: [[phone:(030) 5550 9876]]
We answered +1 (017) 555-7713 twice yesterday.
The office, [[phone:555-010-7788]], is closed today.
tel [[phone:07700 900123]] any time
phone [[phone:0161 496 0000]]
Write to [[email:jane at example dot org]] for details.
Contact: [[email:sam dot field at example dot com]]
mail [[email:office at example dot net]] today
Send it to [[email:lee(at)example(dot)com]] please.
email [[email:kim[at]example.org]] or call
You can write to pat.34@mail7.example.com as well.
Mail pat@example.org and lee@example.net at once.
token = [[secret:"04dbebab91ab85687d33eeaaf9ac699e1188f962"]]
the token = [[secret:"9c8b45435718dcc700c184a7e303cdc64c6a8f7f"]] was used here
api_key = [[secret:"3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"]]
password: [[secret:hunter2blue]]
Password = [[secret:Tr0ub4dor3x]] and nothing else
secret = [[secret:"b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]] then more text
key: [[secret:a81f9c02d7e64b3590fe]] is in the file
api_key: [[secret:77aa0192bc3e4f5d6a7b]]
login with password [[secret:s3cr3tw0rd99]] first
The host [[ip:2001:db8::8a2e:370:7334]] did not answer.
Ping [[ip:fe80::1ff:fe23:4567:890a]] again.
from [[ip:2001:db8:85a3::8a2e]] to the gateway
The server 192.0.2.17 is down, so is 198.51.100.23 today.
Card [[card:4929.1234.5678.9012]] was refused.
card number [[card:5500/0000/0000/0004]] expired
Pay with card 4929 1234 5678 9012 or cash.
The card 4929123456789012 is blocked.
Chapter 3 has 120 pages and 14 tables.
In 1998 and 2004 the river rose by 12 metres.
Version 3.0 came out on 2019-05-14 at 10:30.
Licensed under CC BY-NC 4.0.
GNU General Public License, version 3.
Apache License, Version 2.0.
The total was $1,250.00 for 3 nights.
Room 12, second floor, bed 4.
It cost 15.99 in 2021 and 17.49 in 2022.
See pages 112-118 of volume 2.
The ratio is 3/4, or 0.75 in short.
The match ended 3-2 after 120 minutes.
ISBN 978-0-00-000000-2 is out of print.
The order 4455 left on 12/05/2020.
We met at noon, near the old bridge.
She wrote a long letter to her brother and never sent it.
Nobody at the table said a word.
This is the key to the whole story.
He keeps the secret of the garden.
A token of thanks, they said, and left.
Please call the others before dinner.
The phone rang, but nobody was there.
He forgot the password again, of course.
The email was long and rather dull.
TOTAL!! FOR!! ALL!! OF!! IT!!
word | other | third | thing. | More | words |
the&&& word%%% has### marks$$$ on*** it.%%%
Der Brief kam am 3. Mai an und lag dort bis 1999.
La maison est vieille, mais le jardin est beau.
El perro duerme en la casa desde 2015.
x = 3 and y = 14, so z = 42.
if count == 10: break
a = b + c
Section 4.2.1 explains the method.
About 1,000,000 people live there.
The code is short and clear.
Internationalization and responsibilities notwithstanding, everybody understood.
Unterdessen verantwortungsbewusste Wissenschaftler untersuchten Unterschiede.
Extraordinarily complicated circumstances at headquarters, unfortunately.
The 21st of June was the longest day.
Flight AB123 leaves from gate 7.
The model T1000 has 16 parts.
Roads A1 and B27 are closed until 6.
""".strip().split("\n")
