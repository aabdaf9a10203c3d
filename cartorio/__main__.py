import sys

from cartorio.cli import main

sys.exit(main())
