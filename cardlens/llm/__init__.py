"""Operations that prepare a text corpus for language-model training.

Each module holds one operation with its own general interface; ``queries``
applies them to the tables of a folder and reduces their results to digests.
"""
