import sys

from regweave.cli import main

sys.exit(main())
