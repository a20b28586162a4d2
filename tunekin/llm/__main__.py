from tunekin.cli import main
from tunekin.llm import jobs

main(modules=[jobs])
