from tunekin.cli import main

main()
