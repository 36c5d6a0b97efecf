import sys

from keyfold.cli import main

sys.exit(main())
