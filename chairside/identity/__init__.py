"""Identity resolution. The exports have no client ID, so each normalized name is mapped to a pseudonym.

Keying by name has two failure modes, both handled here: one person with several spellings, and several people
with the same name.
"""
