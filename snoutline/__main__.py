"""``python -m snoutline <job> <tables> <output>``: see ``snoutline.cli``."""

import sys

from snoutline.cli import main

sys.exit(main())
