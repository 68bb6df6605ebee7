"""Jobs that prepare text, pages and vectors for training language models.

Each module holds one operator with its general interface and a thin
``run_*`` query that applies it to a whole table. Nothing else in the
package imports this subpackage.
"""
