import sys

from chargeyard.cli import main

sys.exit(main())
