"""``python -m lextide <job> ...`` runs the command line of :mod:`lextide.cli`."""

from lextide.cli import main

main()
