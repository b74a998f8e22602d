from starlode.cli import main

main()
