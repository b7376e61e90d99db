import sys

from ledgervane.cli import main

sys.exit(main())
