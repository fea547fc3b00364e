"""Text corpus preparation for language model training.

Filtering: ``quality``, ``near_duplicates``, ``decontamination``, ``personal_data``. Annotation:
``language``, ``language_model``. Transformation and storage: ``threads``, ``mixing``, ``token_files``, ``warc``.

Operators that add columns overwrite input columns with the same names and leave the rest unchanged.
Nothing outside this package depends on it.
"""
